"""Merge the many small files that running streams leave, without readers or streams noticing.

A stream's own files and log stay as they are, so streams that write or read
the table go on from their checkpoints.  Merged files lie beside the table, and
a published list says which files stand for which.  ``read_merged`` follows
that list and adds what the stream has appended since, so it finds the table
whole at any time.  Streams never see a merged file and so read no row twice.

Works on Parquet tables without partition columns, one merge at a time.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import deque
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import is_published, publish_table, read_published, read_table

LEAST_BYTES = 128 << 20


@dataclass(frozen=True)
class Merge:
    """Rows of a table, and the files with rows that a reader used before and after a merge."""

    rows: int
    files_before: int
    files_after: int


def _file_list(path: str) -> str:
    return posixpath.join(f"{path}_merged", "files")


def _known_files(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Names of the files that merges have made, with their paths, and of those they have replaced."""
    if not is_published(spark, _file_list(path)):
        return {}
    return {r["name"]: r["path"] for r in read_published(spark, _file_list(path)).collect()}


def _files_of(table: DataFrame) -> dict[str, str]:
    """Paths of a table's files by name; Spark gives every file that it writes a unique one."""
    return {posixpath.basename(f): f for f in map(unquote, table.inputFiles())}


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Snapshot of a stream's table: merged files, and those appended since the last merge."""
    known = _known_files(spark, path)
    table = read_table(spark, path)
    if not known:
        return table
    files = [f for f in known.values() if f] + [f for name, f in _files_of(table).items() if name not in known]
    return spark.read.schema(table.schema).parquet(*files) if files else table.where("false")


def files_to_merge(sizes: dict[str, int], least: int) -> list[list[str]]:
    """Groups of files to make one file of each, so that no two files are left that together hold less than ``least``.

    A file of at least that size stays as it is, so no group holds twice as much.
    """
    waiting = deque(sorted((f for f in sizes if sizes[f] < least), key=lambda f: (sizes[f], f)))
    groups = []
    while len(waiting) > 1 and sizes[waiting[0]] + sizes[waiting[1]] < least:
        group, total = [], 0
        while waiting and total < least:
            total += sizes[waiting[0]]
            group.append(waiting.popleft())
        groups.append(group)
    return groups


def merge_small_files(spark: SparkSession, path: str, least: int = LEAST_BYTES) -> Merge:
    """Merge the small files of a stream's table until no two together hold less than ``least`` bytes.

    Only small files are read and written anew, each new file by one task.
    Where nothing is left to merge, nothing changes.  Replaced files stay for
    the streams, and for readers that still use them.
    """
    before = None
    while True:
        table = read_merged(spark, path)
        name = F.col("_metadata.file_name")
        found = table.groupBy(name.alias("name"), "_metadata.file_size").count().collect()
        before = len(found) if before is None else before
        groups = files_to_merge({r["name"]: r["file_size"] for r in found}, least)
        if not groups:
            return Merge(sum(r["count"] for r in found), before, len(found))

        replaced = {f: n for n, group in enumerate(groups) for f in group}
        numbers = spark.createDataFrame(list(replaced.items()), "__file string, __group int")
        files = _files_of(table)
        rows = spark.read.schema(table.schema).parquet(*[files[f] for f in replaced]).withColumn("__file", name)
        merged = rows.join(numbers, "__file").repartitionById(len(groups), "__group").select(*table.columns)
        folder = posixpath.join(f"{path}_merged", "data", uuid.uuid4().hex)
        merged.write.option("maxRecordsPerFile", 0).parquet(folder)

        known = _known_files(spark, path) | dict.fromkeys(replaced) | _files_of(read_table(spark, folder))
        # A merged file that was merged again is in no stream's table, so nothing has to remember it.
        own = _files_of(read_table(spark, path))
        listed = [(f, place) for f, place in known.items() if place or f in own]
        publish_table(spark.createDataFrame(listed, "name string, path string"), _file_list(path))
