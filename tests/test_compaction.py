"""Merging the small files of stream tables while streams and readers go on."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from cardwatch.plans.inputs import MESSAGES, load
from cardwatch.plans.pipeline import MessageSource, run_streams
from cardwatch.sources.compaction import files_to_merge, merge_small_files, read_merged
from cardwatch.sources.tables import Layout, append_stream, read_table, run_until_caught_up
from tests.helpers import same_rows


def test_no_two_small_files_are_left():
    rnd = random.Random(4)
    for _ in range(300):
        sizes = {str(i): rnd.randrange(1, 200) for i in range(rnd.randrange(12))}
        groups = files_to_merge(sizes, 128)
        gone = [f for g in groups for f in g]
        assert len(gone) == len(set(gone)) and all(len(g) > 1 for g in groups)
        left = sorted([sum(sizes[f] for f in g) for g in groups] + [s for f, s in sizes.items() if f not in gone])
        assert len(left) < 2 or left[0] + left[1] >= 128
        assert groups or left == sorted(sizes.values())


def test_streams_and_readers_go_on_after_a_merge(spark, sf0001, scratch):
    messages, landing, layout = load(spark, sf0001, MESSAGES), os.path.join(scratch, "landing"), Layout(scratch)
    source = MessageSource("parquet", os.path.join(landing, "*", "*.parquet"))
    tables = (layout.bronze, layout.silver, layout.gold)
    middle = messages.approxQuantile("sequence_number", [0.5], 0)[0]
    for part, rows in enumerate((F.col("sequence_number") <= middle, F.col("sequence_number") > middle)):
        messages.where(rows).write.parquet(os.path.join(landing, str(part)))
        run_streams(spark, source, layout)
        for path in tables:
            reader = read_merged(spark, path)  # opened before the merge, used after it
            done = merge_small_files(spark, path)
            assert same_rows(reader, read_table(spark, path)) and same_rows(read_merged(spark, path), reader)
            assert (done.rows, done.files_after) == (reader.count(), 1) and done.files_before >= 1
            assert merge_small_files(spark, path).files_before == 1
    assert read_merged(spark, layout.bronze).count() == messages.count()


def test_only_small_files_are_written_anew(spark, scratch):
    rows, path = os.path.join(scratch, "rows"), os.path.join(scratch, "a table")
    for n in (1, 1, 50_000, 0, 1):
        spark.range(n).coalesce(1).write.mode("append").parquet(rows)
    run_until_caught_up(append_stream(spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(rows), path, os.path.join(scratch, "log")))
    large = max(read_table(spark, path).select("_metadata.file_name", "_metadata.file_size").distinct().collect(), key=lambda r: r["file_size"])
    done = merge_small_files(spark, path, least=20_000)
    assert (done.rows, done.files_before, done.files_after) == (50_003, 4, 2)
    assert large["file_name"] in {os.path.basename(f) for f in read_merged(spark, path).inputFiles()}


def test_tables_without_rows_have_no_files(spark, scratch):
    rows, path = os.path.join(scratch, "rows"), os.path.join(scratch, "a table")
    spark.range(0).write.parquet(rows)
    run_until_caught_up(append_stream(spark.readStream.schema("id long").parquet(rows), path, os.path.join(scratch, "log")))
    done = merge_small_files(spark, path)
    assert (done.rows, done.files_before, done.files_after) == (0, 0, 0) and read_merged(spark, path).count() == 0
