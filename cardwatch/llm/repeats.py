"""Find later copies of text spans across a whole corpus, and take them out.

A span is known by a hash.  Its first copy is the one in the document with the
smallest id, then at the smallest position; only that one stays.  Spans are
counted by their hash alone.  Only those that may repeat, as bitmaps of fixed
size tell, are then sent with their places, and map-side combined, so a span
that occurs in a third of all documents costs one row per task.

Documents are told apart by id and text: rows that repeat as a whole count as
one document and come out alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.phrases import FILTER_BITS, KeyFilter
from cardwatch.llm.storage import stored

ROW_KEY = ("__id_hash", "__text_hash")
FILTER_KEYS = 1 << (FILTER_BITS - 2)  # more repeated spans get more bitmaps, so that few others pass


def with_row_key(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``docs`` with two never-null columns that name a document, whatever its id's type."""
    return docs.withColumns({ROW_KEY[0]: F.xxhash64(F.col(doc_id)), ROW_KEY[1]: F.xxhash64(F.col(text))})


def _maybe_repeated(spans: DataFrame, repeated: DataFrame, filters: int) -> DataFrame:
    """``spans`` without those whose hash is not ``repeated``; a few of these stay."""
    parts = []
    for number in range(filters):
        own = repeated.where(F.pmod(F.shiftright("key", FILTER_BITS), F.lit(filters)) == number)
        known = spans.sparkSession.sparkContext.broadcast(KeyFilter(own))

        def choose(batches: Iterable[pa.RecordBatch], known=known, number=number) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch["spans"]
                found, ends = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
                hashes = found.field("hash").to_numpy()
                left = known.value.holds(hashes.view(np.uint64)) & ((hashes >> FILTER_BITS) % filters == number)
                ends = np.concatenate(([0], np.cumsum(left)))[ends]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.filter(pa.array(left)))
                yield batch.set_column(batch.schema.get_field_index("spans"), "spans", lists)

        parts.append(spans.mapInArrow(choose, spans.schema).where(F.size("spans") > 0))
    return reduce(DataFrame.union, parts)


def later_copies(spans: DataFrame, filter_keys: int = FILTER_KEYS) -> DataFrame:
    """Row keys and ``__places``, the places in a document of all spans that have an earlier copy.

    ``spans`` has a row per document with the row key, ``doc`` (what orders
    documents) and ``spans``, an array of ``place`` (a long) and ``hash``.
    """
    spans = stored(spans, "spans")  # not filtered, which would compute them twice
    counts = spans.select(F.explode("spans.hash").alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    repeated = stored(counts.where("copies > 1").select("key"), "repeated_spans")
    filters = max(1, -(-repeated.count() // filter_keys))
    found = stored(_maybe_repeated(spans, repeated, filters), "maybe_repeated_spans")

    place = ["doc", *ROW_KEY, "place"]
    firsts = found.select("doc", *ROW_KEY, F.inline("spans")).groupBy("hash").agg(F.min(F.struct(*place)).alias("first"))
    firsts = firsts.select("first.*").groupBy(*ROW_KEY).agg(F.collect_list("place").alias("firsts"))
    # What is no first place is a later one.
    places = found.groupBy(*ROW_KEY).agg(F.flatten(F.collect_set("spans.place")).alias("places")).join(firsts, list(ROW_KEY), "left")
    later = F.array_except("places", F.coalesce("firsts", F.array().cast("array<long>")))
    return places.select(*ROW_KEY, later.alias("__places")).where(F.size("__places") > 0)


def attach_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` (with row keys) and ``__places``, the distinct places found in each document, or null."""
    per_doc = places.groupBy(*ROW_KEY).agg(F.collect_set("place").alias("__places"))
    return docs.join(per_doc, list(ROW_KEY), "left")
