"""Changes to a stored alert table: merging a new detection run, correcting for late rows.

A stored alert is known by its window start and user; a null user is one user.
Both operators return rows, so the caller decides when the table is replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION, DetectionRules
from cardwatch.functions.time import time_bucket
from cardwatch.operators.detect import flag_anomalies, user_window_profile
from cardwatch.operators.reports import alert_listing
from cardwatch.schema import ALERT_COLUMNS

# Of differing stored copies of one window, the largest in these columns stands (nulls lowest).
COPY_ORDER = ["tx_count", "max_amount", "avg_amount", "std_amount", "is_anomaly", "window_end"]

_SAME_WINDOW = "a.window_start = b.window_start and a.user_id <=> b.user_id"


def merge_alerts(stored: DataFrame, new: DataFrame) -> DataFrame:
    """``stored`` with ``new`` merged in: one row per window and user, a new alert before any stored one."""
    rows = alert_listing(stored).withColumn("_is_new", F.lit(False)).unionByName(
        alert_listing(new).withColumn("_is_new", F.lit(True))
    )
    best = rows.groupBy("window_start", "user_id").agg(F.max(F.struct("_is_new", *COPY_ORDER)).alias("_best"))
    return best.select("window_start", "user_id", "_best.*").select(*ALERT_COLUMNS)


def late_corrections(stored: DataFrame, silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """What late rows change in ``stored``: the windows to add, update or remove, with their present values.

    ``silver`` marks late rows with ``is_late``.  Only windows that hold one
    can have changed, so no other window is compared.  A window whose stored
    alert already counts all rows needs no correction.
    """
    start = time_bucket("event_time", rules.window).getField("start").alias("window_start")
    touched = silver.where("is_late").select(start, "user_id").distinct()
    profile = flag_anomalies(user_window_profile(silver, rules.window), rules)
    now = profile.alias("a").join(touched.alias("b"), F.expr(_SAME_WINDOW), "left_semi")
    known = stored.select("window_start", "user_id", F.col("tx_count").alias("_counted"))
    change = (
        F.when(F.col("is_anomaly") & F.col("_counted").isNull(), "added")
        .when(~F.col("is_anomaly") & F.col("_counted").isNotNull(), "removed")
        .when(F.col("is_anomaly") & (F.col("_counted") != F.col("tx_count")), "updated")
    )
    compared = now.alias("a").join(known.alias("b"), F.expr(_SAME_WINDOW), "left").select("a.*", "_counted")
    return compared.withColumn("change", change).where("change is not null").drop("_counted")


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """``stored`` after the additions, updates and removals of ``late_corrections``."""
    untouched = stored.alias("a").join(corrections.alias("b"), F.expr(_SAME_WINDOW), "left_anti")
    return untouched.select(*ALERT_COLUMNS).union(corrections.where("change <> 'removed'").select(*ALERT_COLUMNS))
