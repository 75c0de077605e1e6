"""Reports over stored alerts: dashboard views, daily rollups, audits.

Each function takes alerts either with a ``window`` struct (as earlier
detection runs stored them) or with flat ``window_start``/``window_end``.
An alert is a (user, window), so every count here counts windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.functions.time import utc_date, utc_hour
from cardwatch.schema import ALERT_COLUMNS


def flatten_window(alerts: DataFrame) -> DataFrame:
    """Replace a ``window`` struct by ``window_start`` and ``window_end`` columns."""
    if "window" not in alerts.columns:
        return alerts
    rest = [c for c in alerts.columns if c != "window"]
    return alerts.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def alert_listing(alerts: DataFrame) -> DataFrame:
    """Every stored alert row, repeated rows included, window flattened."""
    return flatten_window(alerts).select(*ALERT_COLUMNS)


def alert_details(alerts: DataFrame) -> DataFrame:
    """Dashboard detail table: user, mean, max, count and window bounds."""
    return flatten_window(alerts).select(
        "user_id", "avg_amount", "max_amount", "tx_count", "window_start", "window_end"
    )


def alerts_over_time(alerts: DataFrame) -> DataFrame:
    """Alert rows per window start, ascending; empty windows have no row."""
    return (
        flatten_window(alerts)
        .groupBy("window_start")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy("window_start")
    )


def top_users(alerts: DataFrame) -> DataFrame:
    """Alert rows per user, most first; ties by user id with null first."""
    return (
        alerts.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"))
        .orderBy(F.desc("anomaly_count"), F.asc_nulls_first("user_id"))
    )


def with_event_date(alerts: DataFrame) -> DataFrame:
    """Tag each alert with the UTC date on which its window starts."""
    return flatten_window(alerts).withColumn("event_date", utc_date("window_start"))


def daily_stats(alerts: DataFrame) -> DataFrame:
    """Per UTC day: alerts, distinct non-null users, mean and max of window maxima."""
    return (
        with_event_date(alerts)
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("anomaly_count"),
            F.count_distinct("user_id").alias("users_with_anomalies"),
            F.avg("max_amount").alias("avg_anomaly_amount"),
            F.max("max_amount").alias("max_anomaly_amount"),
        )
        .orderBy("event_date")
    )


def alerts_per_user_per_day(alerts: DataFrame) -> DataFrame:
    """Alert rows and largest maximum per user per UTC day."""
    return (
        with_event_date(alerts)
        .groupBy("event_date", "user_id")
        .agg(F.count(F.lit(1)).alias("anomaly_count"), F.max("max_amount").alias("max_anomaly_amount"))
    )


def hourly_alert_trend(alerts: DataFrame) -> DataFrame:
    """Alert rows and distinct non-null users per UTC hour of window start."""
    return (
        flatten_window(alerts)
        .withColumn("hour_start", utc_hour("window_start"))
        .groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("anomaly_count"), F.count_distinct("user_id").alias("users"))
        .orderBy("hour_start")
    )


def distinct_alerts(alerts: DataFrame) -> DataFrame:
    """Alert rows with exact repeats removed (nulls equal to nulls)."""
    return alert_listing(alerts).dropDuplicates()


def repeated_alert_rows(alerts: DataFrame) -> DataFrame:
    """Alert windows stored more than once, and whether the copies are identical.

    Two grouping passes, both hash aggregates: first on every column (so
    identical copies collapse, nulls equal), then on (window, user) counting
    copies and distinct variants.
    """
    rows = alert_listing(alerts)
    variants = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_window = variants.groupBy("window_start", "user_id").agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
    )
    return per_window.where(F.col("copies") >= 2).select(
        "window_start", "user_id", F.col("copies").cast("long"), (F.col("_variants") == 1).alias("identical")
    )


def user_alert_span(alerts: DataFrame) -> DataFrame:
    """Per user: first and last alerted window, distinct windows, largest maximum."""
    return (
        flatten_window(alerts)
        .groupBy("user_id")
        .agg(
            F.min("window_start").alias("first_window_start"),
            F.max("window_start").alias("last_window_start"),
            F.count_distinct("window_start").alias("alert_windows"),
            F.max("max_amount").alias("max_anomaly_amount"),
        )
    )


def user_alert_lookup(alerts: DataFrame, user_id: str | None) -> DataFrame:
    """Every stored alert of one user, newest window first.

    The match is exact, and a null ``user_id`` matches nothing.  The equality
    filter reaches the Parquet scan as a pushed filter.
    """
    flat = flatten_window(alerts)
    return (
        flat.where(F.col("user_id") == F.lit(user_id))
        .select("window_start", "window_end", "avg_amount", "std_amount", "max_amount", "tx_count")
        .orderBy(F.desc("window_start"))
    )
