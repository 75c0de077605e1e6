"""Alerts judged against the producer's injected-anomaly labels, and drill-downs.

The label is ground truth from the simulator; it is never an input of the
rules, only of these evaluations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION, DetectionRules
from cardwatch.functions.time import time_bucket, utc_date
from cardwatch.operators.detect import flag_anomalies, user_window_profile

# Grid of rule parameters scored by ``rule_threshold_grid``.
SIGMA_MULTIPLIERS = [2.0, 2.5, 3.0, 3.5, 4.0]
ABSOLUTE_LIMITS = [1000.0, 1500.0, 2000.0, 2500.0, 3000.0]


def labelled_windows(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Window profile with ``is_anomaly`` (the rule) and ``labelled`` (any labelled row)."""
    return flag_anomalies(user_window_profile(silver, rules.window, with_label=True), rules)


def alert_label_confusion(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Confusion counts over all user windows: four rows, zero-filled."""
    w = labelled_windows(silver, rules)
    a, lab = F.col("is_anomaly"), F.col("labelled")
    counts = w.agg(
        F.count_if(a & lab).alias("tt"),
        F.count_if(a & ~lab).alias("tf"),
        F.count_if(~a & lab).alias("ft"),
        F.count_if(~a & ~lab).alias("ff"),
    )
    cells = F.array(
        F.struct(F.lit(True).alias("alerted"), F.lit(True).alias("labelled"), F.col("tt").alias("windows")),
        F.struct(F.lit(True).alias("alerted"), F.lit(False).alias("labelled"), F.col("tf").alias("windows")),
        F.struct(F.lit(False).alias("alerted"), F.lit(True).alias("labelled"), F.col("ft").alias("windows")),
        F.struct(F.lit(False).alias("alerted"), F.lit(False).alias("labelled"), F.col("ff").alias("windows")),
    )
    return counts.select(F.inline(cells))


def rule_threshold_grid(
    silver: DataFrame,
    window: str = DEFAULT_DETECTION.window,
    multipliers: list[float] = SIGMA_MULTIPLIERS,
    limits: list[float] = ABSOLUTE_LIMITS,
) -> DataFrame:
    """Alerts, true positives, precision and recall for each (k, limit) pair.

    All pairs are scored in one aggregate over the window profile: each pair
    contributes two conditional counts, so no window is replicated per pair.
    """
    prof = user_window_profile(silver, window, with_label=True)
    lab = F.col("labelled")
    aggs = [F.count_if(lab).alias("_labelled")]
    cells = []
    for i, k in enumerate(multipliers):
        sigma = F.coalesce(F.col("max_amount") > F.col("avg_amount") + F.lit(k) * F.col("std_amount"), F.lit(False))
        for j, limit in enumerate(limits):
            alert = sigma | (F.col("max_amount") > F.lit(limit))
            aggs += [F.count_if(alert).alias(f"a_{i}_{j}"), F.count_if(alert & lab).alias(f"t_{i}_{j}")]
            cells.append(
                F.struct(
                    F.lit(float(k)).alias("k"),
                    F.lit(float(limit)).alias("limit"),
                    F.col(f"a_{i}_{j}").alias("alerts"),
                    F.col(f"t_{i}_{j}").alias("true_positives"),
                )
            )
    wide = prof.agg(*aggs)
    long = wide.select(F.col("_labelled"), F.inline(F.array(*cells)))
    return long.select(
        "k",
        "limit",
        "alerts",
        "true_positives",
        F.when(F.col("alerts") > 0, F.col("true_positives") / F.col("alerts")).alias("precision"),
        F.try_divide("true_positives", "_labelled").alias("recall"),
    )


def _with_window_start(silver: DataFrame, window: str) -> DataFrame:
    return silver.withColumn("window_start", time_bucket("event_time", window).getField("start"))


def _window_keys(alerts: DataFrame) -> DataFrame:
    return alerts.select(F.col("window_start").alias("_ws"), F.col("user_id").alias("_uid"))


def _on_window(rows: DataFrame, keys: DataFrame):
    return (rows["window_start"] == keys["_ws"]) & rows["user_id"].eqNullSafe(keys["_uid"])


def alert_transactions(silver: DataFrame, alerts: DataFrame, window: str = DEFAULT_DETECTION.window) -> DataFrame:
    """Silver rows inside alert windows, with the window start.

    An equi-join on (window start, user) with null users matched null-safe.
    The alert side is one row per window, so each transaction appears at
    most once; Spark's adaptive execution broadcasts it only when its
    measured size is under the broadcast threshold and splits skewed keys
    otherwise.
    """
    rows = _with_window_start(silver, window)
    keys = _window_keys(alerts)
    return rows.join(keys, _on_window(rows, keys), "left_semi")


def missed_labelled_transactions(
    silver: DataFrame, alerts: DataFrame, window: str = DEFAULT_DETECTION.window
) -> DataFrame:
    """Labelled silver rows that fall in no alert window: the rule's misses."""
    rows = _with_window_start(silver.where(F.col("is_injected_anomaly")), window)
    keys = _window_keys(alerts)
    return rows.join(keys, _on_window(rows, keys), "left_anti").select(
        "transaction_id", "user_id", "amount", "event_time", "window_start"
    )


def alert_rate_per_day(silver: DataFrame, rules: DetectionRules = DEFAULT_DETECTION) -> DataFrame:
    """Per UTC day of window start: active user windows, alerting ones, and the share."""
    flagged = flag_anomalies(user_window_profile(silver, rules.window), rules)
    per_day = flagged.groupBy(utc_date("window_start").alias("event_date")).agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("is_anomaly")).alias("alert_windows")
    )
    return per_day.withColumn("alert_rate", F.col("alert_windows") / F.col("windows"))


def daily_transaction_volume(silver: DataFrame) -> DataFrame:
    """Per UTC day of event time: transactions, distinct users, total and max amount."""
    return silver.groupBy(utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("amount").alias("total_amount"),
        F.max("amount").alias("max_amount"),
    )


def merchant_alert_exposure(silver: DataFrame, alerts: DataFrame, window: str = DEFAULT_DETECTION.window) -> DataFrame:
    """Per merchant: clean transactions, those inside alert windows, and the share.

    Merchant ids are heavily skewed, so the per-merchant counts are combined
    in each map task before the shuffle.  Each transaction is matched to at
    most one alert window (the alert side has one row per window).
    """
    rows = _with_window_start(silver, window)
    keys = _window_keys(alerts).withColumn("_in_alert", F.lit(True))
    joined = rows.join(keys, _on_window(rows, keys), "left")
    per_merchant = joined.groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.coalesce(F.col("_in_alert"), F.lit(False))).alias("alert_transactions"),
        F.sum("amount").alias("total_amount"),
    )
    return per_merchant.withColumn("alert_share", F.col("alert_transactions") / F.col("transactions"))

