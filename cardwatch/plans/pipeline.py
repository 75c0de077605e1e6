"""The whole chain: messages to bronze, silver, gold alerts and daily statistics.

Each stream runs until it has caught up with its input (``availableNow``)
before the next one starts, and each keeps its own checkpoint under the
layout's root, so calling ``run_streams`` again on the same root resumes
from the saved offsets and state: nothing is repeated or lost.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.config import DEFAULT_CLEANING, DEFAULT_DETECTION, CleaningRules, DetectionRules
from cardwatch.operators import reports
from cardwatch.plans.publish import publish_views
from cardwatch.schema import ALERT_COLUMNS, DAILY_STATS_COLUMNS
from cardwatch.sources.compaction import read_merged
from cardwatch.sources.messages import read_messages
from cardwatch.sources.tables import Layout, publish_table, run_until_caught_up
from cardwatch.streaming.jobs import clean_stream, detect_stream, ingest_stream, layer_stream


@dataclass(frozen=True)
class MessageSource:
    """Where messages come from: a format, an optional path and options."""

    format: str = "parquet"
    path: str | None = None
    options: tuple[tuple[str, str], ...] = ()
    file_glob: str | None = None

    def open(self, spark: SparkSession) -> DataFrame:
        return read_messages(spark, self.format, self.path, dict(self.options), self.file_glob)


def run_streams(
    spark: SparkSession,
    source: MessageSource,
    layout: Layout,
    cleaning: CleaningRules = DEFAULT_CLEANING,
    detection: DetectionRules = DEFAULT_DETECTION,
) -> Layout:
    """Run ingest, clean and detect in order, each until caught up."""
    run_until_caught_up(ingest_stream(source.open(spark), layout))
    run_until_caught_up(clean_stream(layer_stream(spark, layout.bronze), layout, cleaning))
    run_until_caught_up(detect_stream(layer_stream(spark, layout.silver), layout, detection))
    return layout


def publish_daily(spark: SparkSession, layout: Layout) -> DataFrame:
    """Replace the daily statistics table from the gold table and return it."""
    alerts = read_merged(spark, layout.gold).select(*ALERT_COLUMNS)
    return publish_table(reports.daily_stats(alerts), layout.daily_stats).select(*DAILY_STATS_COLUMNS).orderBy("event_date")


def run_pipeline(
    spark: SparkSession,
    source: MessageSource,
    layout: Layout,
    cleaning: CleaningRules = DEFAULT_CLEANING,
    detection: DetectionRules = DEFAULT_DETECTION,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Streams, then the published dashboard views by name and the daily statistics table.

    Other sessions read the views with ``publish.read_views`` on the same layout.
    """
    run_streams(spark, source, layout, cleaning, detection)
    return publish_views(read_merged(spark, layout.gold), layout), publish_daily(spark, layout)
