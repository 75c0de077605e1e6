"""Jobs over a folder of tables: each function takes ``(spark, data_dir)``.

``data_dir`` holds ``payment_messages``, ``txn_bronze`` and ``alert_history``
as Parquet.  Jobs that write tables put them in a fresh folder under the
session's shared checkpoint directory and return what they wrote.
"""
