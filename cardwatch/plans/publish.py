"""Publish the dashboard views as stored tables that any session reads under fixed names."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import reports
from cardwatch.sources.tables import (
    Layout,
    overwrite_table,
    publish_tables,
    published_version,
    read_table,
    run_folder,
)

VIEWS = {
    "alert_listing": reports.alert_listing,
    "alerts_over_time": reports.alerts_over_time,
    "top_users": reports.top_users,
    "alert_details": reports.alert_details,
}


def read_snapshot(alerts: DataFrame) -> DataFrame:
    """The alerts as they are now, so that views built from them agree while new ones arrive."""
    path = run_folder(alerts.sparkSession, "alert_snapshot")
    overwrite_table(alerts, path)
    return read_table(alerts.sparkSession, path, schema=alerts.schema)


def read_views(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The stored views by name, all from the last complete run."""
    folder = published_version(spark, layout.dashboard)
    return {name: read_table(spark, posixpath.join(folder, name)) for name in VIEWS}


def publish_views(alerts: DataFrame, layout: Layout) -> dict[str, DataFrame]:
    """Store all four views of one state of ``alerts`` and switch readers over to them together."""
    snapshot = read_snapshot(alerts)
    publish_tables({name: view(snapshot) for name, view in VIEWS.items()}, layout.dashboard)
    return read_views(alerts.sparkSession, layout)


def view_counts(views: dict[str, DataFrame]) -> DataFrame:
    """Per stored view its rows and the alert rows that they account for."""
    counts = None
    for name, table in views.items():
        alerts_in = F.sum("anomaly_count") if "anomaly_count" in table.columns else F.count(F.lit(1))
        row = table.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(alerts_in, F.lit(0)).alias("alert_count"))
        row = row.select(F.lit(name).alias("view_name"), "row_count", "alert_count")
        counts = row if counts is None else counts.union(row)
    return counts
