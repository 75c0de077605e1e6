"""Declared schemas: the JSON wire format and the stored tables.

The JSON keys stay camelCase because producers send them that way; every
stored column is snake_case.  Nothing is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# JSON keys of one transaction message, in declaration order, with the
# snake_case column each one becomes.
MESSAGE_FIELDS = [
    ("transactionId", "transaction_id"),
    ("userId", "user_id"),
    ("merchantId", "merchant_id"),
    ("amount", "amount"),
    ("currency", "currency"),
    ("country", "country"),
    ("channel", "channel"),
    ("timestamp", "raw_timestamp"),
    ("deviceId", "device_id"),
    ("isInjectedAnomaly", "is_injected_anomaly"),
]

_MESSAGE_TYPES = {"amount": T.DoubleType(), "isInjectedAnomaly": T.BooleanType()}

MESSAGE_SCHEMA = T.StructType(
    [T.StructField(key, _MESSAGE_TYPES.get(key, T.StringType()), True) for key, _ in MESSAGE_FIELDS]
)

# The same keys read as raw text; used to tell a missing value from one
# that was present but had the wrong type.
MESSAGE_TEXT_SCHEMA = T.StructType([T.StructField(key, T.StringType(), True) for key, _ in MESSAGE_FIELDS])

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("merchant_id", T.StringType(), True),
        T.StructField("amount", T.DoubleType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("country", T.StringType(), True),
        T.StructField("channel", T.StringType(), True),
        T.StructField("raw_timestamp", T.StringType(), True),
        T.StructField("device_id", T.StringType(), True),
        T.StructField("is_injected_anomaly", T.BooleanType(), True),
        T.StructField("event_time", T.TimestampType(), True),
    ]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Silver keeps the bronze schema; only validation and deduplication differ.
SILVER_SCHEMA = BRONZE_SCHEMA

MESSAGES_SCHEMA = T.StructType(
    [
        T.StructField("sequence_number", T.LongType(), True),
        T.StructField("partition_id", T.IntegerType(), True),
        T.StructField("enqueued_time", T.TimestampType(), True),
        T.StructField("body", T.BinaryType(), True),
    ]
)

WINDOW_STRUCT = T.StructType(
    [T.StructField("start", T.TimestampType(), True), T.StructField("end", T.TimestampType(), True)]
)

# Stored alerts as earlier detection runs appended them, with the window
# as a struct.
ALERT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("window", WINDOW_STRUCT, True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("std_amount", T.DoubleType(), True),
        T.StructField("max_amount", T.DoubleType(), True),
        T.StructField("tx_count", T.LongType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

# Verdicts on user windows as detection runs log them, one row per verdict written.
DETECTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("run_id", T.LongType(), True),
        T.StructField("checkpoint_id", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("std_amount", T.DoubleType(), True),
        T.StructField("max_amount", T.DoubleType(), True),
        T.StructField("tx_count", T.LongType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

# Alerts as this library writes them: window bounds flattened.
ALERT_COLUMNS = [
    "window_start",
    "window_end",
    "user_id",
    "avg_amount",
    "std_amount",
    "max_amount",
    "tx_count",
    "is_anomaly",
]
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("avg_amount", T.DoubleType(), True),
        T.StructField("std_amount", T.DoubleType(), True),
        T.StructField("max_amount", T.DoubleType(), True),
        T.StructField("tx_count", T.LongType(), True),
        T.StructField("is_anomaly", T.BooleanType(), True),
    ]
)

WINDOW_STATS_COLUMNS = ["window_start", "window_end", "user_id", "avg_amount", "tx_count"]
PROFILE_COLUMNS = ["window_start", "window_end", "user_id", "avg_amount", "std_amount", "max_amount", "tx_count"]

DAILY_STATS_COLUMNS = [
    "event_date",
    "anomaly_count",
    "users_with_anomalies",
    "avg_anomaly_amount",
    "max_anomaly_amount",
]
