"""Loading the input tables of a data folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schema import ALERT_HISTORY_SCHEMA, BRONZE_SCHEMA, DETECTION_LOG_SCHEMA, MESSAGES_SCHEMA

MESSAGES = "payment_messages"
BRONZE = "txn_bronze"
ALERTS = "alert_history"
VERDICTS = "detection_log"

_SCHEMAS = {MESSAGES: MESSAGES_SCHEMA, BRONZE: BRONZE_SCHEMA, ALERTS: ALERT_HISTORY_SCHEMA, VERDICTS: DETECTION_LOG_SCHEMA}


def table_file(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A pattern for the table, since a stream reads a single file only through one."""
    return table_file(data_dir, name) + "*"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Snapshot of one input table."""
    return spark.read.parquet(table_file(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table, a file or a folder of files, read as a stream with its declared schema."""
    return spark.readStream.schema(_SCHEMAS[name]).parquet(stream_path(data_dir, name))
