"""Silver to gold: per-user window statistics and the anomaly rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION, DetectionRules
from cardwatch.functions.rules import absolute_rule, anomaly_flag, sigma_rule
from cardwatch.functions.time import time_bucket
from cardwatch.schema import ALERT_COLUMNS, PROFILE_COLUMNS, WINDOW_STATS_COLUMNS


def _flatten(agg: DataFrame, columns: list[str]) -> DataFrame:
    out = agg.withColumn("window_start", F.col("window.start")).withColumn("window_end", F.col("window.end"))
    return out.select(*columns)


def user_window_stats(df: DataFrame, window: str = DEFAULT_DETECTION.window) -> DataFrame:
    """Mean amount and transaction count per user and tumbling window.

    A null user is one group.  On a watermarked stream in append mode each
    window is emitted once, when it closes.
    """
    agg = df.groupBy(time_bucket("event_time", window).alias("window"), F.col("user_id")).agg(
        F.avg("amount").alias("avg_amount"),
        F.count(F.lit(1)).alias("tx_count"),
    )
    return _flatten(agg, WINDOW_STATS_COLUMNS)


def user_window_profile(
    df: DataFrame, window: str = DEFAULT_DETECTION.window, with_label: bool = False
) -> DataFrame:
    """Mean, sample stddev, max and count per user and window: the rules' inputs.

    All four are fixed-size aggregation buffers, so Spark combines them in
    each map task before the single shuffle on (window, user).  With
    ``with_label`` a ``labelled`` column says whether any row of the window
    carries the producer's injected-anomaly label (null counts as false).
    """
    aggs = [
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.lit(1)).alias("tx_count"),
    ]
    columns = list(PROFILE_COLUMNS)
    if with_label:
        aggs.append(F.max(F.coalesce(F.col("is_injected_anomaly"), F.lit(False))).alias("labelled"))
        columns.append("labelled")
    agg = df.groupBy(time_bucket("event_time", window).alias("window"), F.col("user_id")).agg(*aggs)
    return _flatten(agg, columns)


def flag_anomalies(profile: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Add ``is_anomaly``: sigma or absolute rule, never null."""
    return profile.withColumn("is_anomaly", anomaly_flag(rules))


def alerts_only(flagged: DataFrame) -> DataFrame:
    """Keep flagged windows (a HAVING on the aggregate)."""
    return flagged.where(F.col("is_anomaly"))


def detect(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Alert windows of silver, in the stored alert layout."""
    return alerts_only(flag_anomalies(user_window_profile(silver, rules.window), rules)).select(*ALERT_COLUMNS)


def sigma_alerts(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Windows flagged by the sigma rule, whatever the absolute rule says."""
    prof = user_window_profile(silver, rules.window)
    return prof.where(F.coalesce(sigma_rule(rules.k), F.lit(False))).withColumn("is_anomaly", F.lit(True))


def absolute_alerts(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Windows flagged by the absolute rule, whatever the sigma rule says."""
    prof = user_window_profile(silver, rules.window)
    return prof.where(F.coalesce(absolute_rule(rules.limit), F.lit(False))).withColumn("is_anomaly", F.lit(True))


def rule_overlap_counts(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Alert windows found by each rule alone and by both, as three rows.

    One pass: the three classes are conditional counts of one global
    aggregate, then unpivoted, so a class with no windows still has a row.
    """
    prof = user_window_profile(silver, rules.window)
    s = F.coalesce(sigma_rule(rules.k), F.lit(False))
    a = F.coalesce(absolute_rule(rules.limit), F.lit(False))
    counts = prof.agg(
        F.count_if(s & ~a).alias("sigma_only"),
        F.count_if(a & ~s).alias("absolute_only"),
        F.count_if(s & a).alias("both"),
    )
    return counts.unpivot([], ["sigma_only", "absolute_only", "both"], "rule", "window_count")
