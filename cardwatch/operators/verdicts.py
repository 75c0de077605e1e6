"""Verdicts of many detection runs on the same user windows.

Every run logs what it decided about a window.  Entries are ordered by
``entry_id``, whichever run wrote them, and a null user is one user.  Only a true
``is_anomaly`` is an alert; false and null are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER_WINDOW = ["window_start", "user_id"]
MEASURES = ["window_end", "avg_amount", "std_amount", "max_amount", "tx_count"]
SETTLED_COLUMNS = ["window_start", "window_end", "user_id", "avg_amount", "std_amount", "max_amount", "tx_count", "run_id", "checkpoint_id"]


def standing_verdicts(log: DataFrame) -> DataFrame:
    """The latest entry of each user window.

    The entries' order of arrival does not matter, and an entry that comes
    twice changes nothing.  Entries are combined in every task first, so a window
    that was judged very often costs one row per task.
    """
    rest = [c for c in log.columns if c not in (*USER_WINDOW, "entry_id")]
    latest = log.groupBy(*USER_WINDOW).agg(F.max_by(F.struct(*rest), "entry_id").alias("_entry"), F.max("entry_id").alias("entry_id"))
    return latest.select(*USER_WINDOW, "entry_id", "_entry.*").select(*log.columns)


def alert_changes(log: DataFrame) -> DataFrame:
    """What each entry changed about its window's alert: ``added``, ``updated``, ``repeated`` or ``removed``.

    An entry is compared with the one just before it on the same window.
    Where neither is an alert, nothing changed and there is no row.
    """
    in_order = Window.partitionBy(*USER_WINDOW).orderBy("entry_id")
    before = F.lag(F.struct("run_id", "is_anomaly", *MEASURES)).over(in_order)
    compared = log.withColumn("_before", before)
    alerts = F.coalesce(F.col("is_anomaly"), F.lit(False))
    alerted = F.coalesce(F.col("_before.is_anomaly"), F.lit(False))
    same = F.lit(True)
    for name in MEASURES:
        same = same & F.col(name).eqNullSafe(F.col(f"_before.{name}"))
    change = F.when(alerts & ~alerted, "added").when(alerted & ~alerts, "removed").when(alerts & same, "repeated").when(alerts, "updated")
    return compared.select(
        "entry_id", "run_id", F.col("_before.run_id").alias("previous_run_id"), *USER_WINDOW, change.alias("change")
    ).where("change is not null")
