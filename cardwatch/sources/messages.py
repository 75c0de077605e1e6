"""Message sources: a broker topic, a captured message log, or landed JSON lines.

Each yields a stream with a ``body`` column (bytes or text) and, where the
source has them, ``sequence_number``, ``partition_id`` and ``enqueued_time``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cardwatch.schema import MESSAGES_SCHEMA
from cardwatch.sources.tables import Layout, append_stream, read_table, read_table_stream, run_folder, stream_settings

_TEXT_SCHEMA = StructType([StructField("value", StringType(), True)])
# Spark looks only now and then whether a cached table still fits into memory, so each step must be small.
_SMALL_CACHE_STEPS = {"spark.sql.inMemoryColumnarStorage.batchSize": "1000"}


def read_messages(
    spark: SparkSession,
    format: str,
    path: str | None = None,
    options: dict[str, str] | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Subscribe to messages.

    ``kafka`` (Event Hubs speaks the Kafka protocol) maps the record value to
    ``body`` and offset, partition and timestamp to the capture columns; it
    needs Spark's Kafka package on the classpath.  ``parquet`` reads a
    captured message log with the declared capture schema.  ``text`` reads
    landed JSON lines, one message per line.
    """
    options = dict(options or {})
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("offset").alias("sequence_number"),
            F.col("partition").alias("partition_id"),
            F.col("timestamp").alias("enqueued_time"),
            F.col("value").alias("body"),
        )
    if path is None:
        raise ValueError(f"a path is needed for {format} messages")
    if format == "text":
        lines = read_table_stream(spark, path, _TEXT_SCHEMA, "text", file_glob, options)
        return lines.select(F.col("value").alias("body"))
    return read_table_stream(spark, path, MESSAGES_SCHEMA, format, file_glob, options)


@dataclass
class TapResult:
    """Outcome of a stream tap: the preview, whether it holds all available input, and any failure."""

    name: str
    preview: DataFrame
    complete: bool
    error: str | None


def tap_stream(stream: DataFrame, name: str, seconds: float | None = 10.0, rows: int | None = 10_000) -> TapResult:
    """Connection check: stream rows into the in-memory table ``name``, within a budget.

    The tap stops by itself when the available input is read, when ``seconds``
    have passed or when the preview holds ``rows`` rows; ``complete`` says
    whether the first came true.  A failure of the stream is reported, not
    raised.  The stream lands in a new folder that the cluster shares, and the
    table caches it in the executors' memory, or on their disks where that is
    full.  The driver holds none of its rows.
    """
    spark = stream.sparkSession
    layout = Layout(run_folder(spark, "stream_tap"))
    path = layout.table("preview")
    # One row beyond the budget tells a cut preview from one that just fits.
    read = stream if rows is None else stream.limit(rows + 1)
    query = append_stream(read, path, layout.checkpoint("preview"), query_name=name)
    ended, error = False, None
    try:
        ended = bool(query.awaitTermination(seconds)) if seconds is not None else query.awaitTermination() is None
    except StreamingQueryException as failure:
        error = str(failure)
    finally:
        query.stop()
    read_table(spark, path, schema=stream.schema).createOrReplaceTempView(name)
    preview = spark.table(name)
    with stream_settings(spark, _SMALL_CACHE_STEPS):
        spark.catalog.cacheTable(name)
        held = preview.count()  # fills the cache
    cut = rows is not None and held > rows
    return TapResult(name, preview.limit(rows) if cut else preview, ended and not cut and error is None, error)
