"""Large payments that hide one another from the sigma rule.

Two equal outliers in one window raise its mean and deviation so far that
neither exceeds them.  Here a payment is judged by the smaller payments of its
window alone, so further large ones never protect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION, DetectionRules
from cardwatch.functions.rules import anomaly_flag
from cardwatch.functions.time import time_bucket

MIN_BASELINE = 10


def masked_outliers(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """User windows with payments above ``mean + k * deviation`` of all strictly smaller ones.

    A baseline of fewer than ``min_baseline`` payments judges nothing.
    ``in_gold`` says whether the usual rules flag the window as well.
    """
    window = ["window_start", "user_id"]
    payments = silver.select(time_bucket("event_time", rules.window).getField("start").alias("window_start"), "user_id", "amount")
    # Equal amounts share a step, so a range over steps leaves them out of each other's baseline.
    step = F.dense_rank().over(Window.partitionBy(*window).orderBy("amount"))
    smaller = Window.partitionBy(*window).orderBy("_step").rangeBetween(Window.unboundedPreceding, -1)
    limit = F.avg("amount").over(smaller) + rules.k * F.stddev_samp("amount").over(smaller)
    enough = F.count(F.lit(1)).over(smaller) >= min_baseline
    judged = payments.withColumn("_step", step).withColumn("_outlier", enough & (F.col("amount") > limit))
    outlier = F.when(F.col("_outlier"), F.col("amount"))
    found = judged.groupBy(*window).agg(
        F.count(outlier).alias("outliers"), F.min(outlier).alias("min_outlier"), F.max(outlier).alias("max_outlier"),
        F.avg("amount").alias("avg_amount"), F.stddev_samp("amount").alias("std_amount"), F.max("amount").alias("max_amount"),
    )
    return found.where("outliers > 0").select(*window, "outliers", "min_outlier", "max_outlier", anomaly_flag(rules).alias("in_gold"))
