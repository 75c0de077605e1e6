"""Tables addressed by path: snapshot and incremental scans, sinks, layout.

Parquet is the default format; any file format Spark knows (``delta`` where
its package is installed) can be passed instead.  Stream tables need a
declared schema, because a stream never infers one.
"""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

KEPT_VERSIONS = 8

# Spark refuses every sort on a stream, as a global order would need the whole
# stream; the order of one task's rows inside a micro-batch does not.
ORDERED_INPUT = {"spark.sql.streaming.unsupportedOperationCheck": "false"}
# Late rows are judged by the watermark of all earlier micro-batches.  With
# several stateful operators in one query Spark must judge one batch behind.
NEWEST_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def read_table(spark: SparkSession, path: str, format: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Snapshot scan of a table (a directory or a single file)."""
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    format: str = "parquet",
    file_glob: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Incremental scan: rows of files appended to ``path`` since the last batch.

    ``file_glob`` restricts the scan to matching file names inside ``path``,
    which lets a stream read one file of a shared folder.
    """
    reader = spark.readStream.format(format).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if options:
        reader = reader.options(**options)
    return reader.load(path)


def overwrite_table(df: DataFrame, path: str, format: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace the whole table with ``df``; a rerun leaves the same rows."""
    writer = df.write.format(format).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _newest_version(spark: SparkSession, path: str) -> int:
    """Number of the last complete version of a published table; 0 before the first."""
    try:
        marks = spark.read.schema("id long").options(recursiveFileLookup=True, ignoreMissingFiles=True)
        return marks.parquet(posixpath.join(path, "complete")).agg(F.max("id")).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def published_version(spark: SparkSession, path: str) -> str:
    """Folder of the last complete version of what ``publish_tables`` writes to ``path``."""
    return posixpath.join(path, "versions", str(_newest_version(spark, path) % KEPT_VERSIONS))


def is_published(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a complete version yet."""
    return _newest_version(spark, path) > 0


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of a table that ``publish_table`` writes."""
    return read_table(spark, published_version(spark, path))


def publish_tables(tables: dict[str, DataFrame], path: str) -> str:
    """Replace a set of whole tables together while others read them; returns the new version's folder.

    The new version gets a folder of its own and counts only once all its
    tables are complete, so readers always find one, all from the same run,
    also after a failed write.  The last ``KEPT_VERSIONS`` stay, for queries
    that still read them; older ones make room.  A set has one writer at a time.
    """
    spark = next(iter(tables.values())).sparkSession
    version = _newest_version(spark, path) + 1
    place = str(version % KEPT_VERSIONS)
    folder = posixpath.join(path, "versions", place)
    for name, table in tables.items():
        overwrite_table(table, posixpath.join(folder, name) if name else folder)
    overwrite_table(spark.range(version, version + 1, 1, 1), posixpath.join(path, "complete", place))
    return folder


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace one whole table while others read it; ``df`` may be made from the table itself."""
    publish_tables({"": df}, path)
    return read_published(df.sparkSession, path)


@contextmanager
def stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Session settings for the streams that start inside; a stream keeps those it started with."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def trigger_kwargs(trigger: dict | None) -> dict:
    """Trigger arguments; the default runs until caught up, then stops."""
    return dict(trigger) if trigger else {"availableNow": True}


def append_stream(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    format: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Append a stream to a table under a checkpoint.

    The checkpoint holds source offsets, operator state and the commit log,
    so a restart resumes where the last committed batch ended and the file
    sink's own log keeps readers from seeing a batch twice.
    """
    writer = (
        stream.writeStream.format(format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs(trigger))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query to finish its available input; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and checkpoints shared by the whole cluster.

    It is the session's checkpoint directory (``spark.checkpoint.dir``).  When
    none is configured and Spark runs in local mode, a fresh local folder is
    made and registered as the checkpoint directory; on a cluster a missing
    setting is an error, since a machine-local folder would not be shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    return posixpath.join(shared_root(spark), "cardwatch", f"{job}-{uuid.uuid4().hex[:12]}")


@dataclass(frozen=True)
class Layout:
    """Where each layer's table and each stream's checkpoint live under one root.

    A stream appends to its own table and keeps a log there, so batch rebuilds
    of the same layer go to another root.
    """

    root: str

    def table(self, name: str) -> str:
        return posixpath.join(self.root, "tables", name)

    def checkpoint(self, name: str) -> str:
        return posixpath.join(self.root, "checkpoints", name)

    @property
    def bronze(self) -> str:
        return self.table("bronze")

    @property
    def silver(self) -> str:
        return self.table("silver")

    @property
    def gold(self) -> str:
        return self.table("gold_alerts")

    @property
    def window_stats(self) -> str:
        return self.table("user_window_stats")

    @property
    def daily_stats(self) -> str:
        return self.table("daily_stats")

    @property
    def dashboard(self) -> str:
        return self.table("dashboard")

    @property
    def quarantine(self) -> str:
        return self.table("quarantine")
