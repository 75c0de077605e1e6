"""Remove passages of whole lines that the corpus repeats.

Two kinds of pieces are compared, and the later copies of equal ones go.  Both
depend on the lines themselves and not on their place, so an inserted or
deleted line changes only the pieces beside it.

* Content-defined chunks: a rolling hash over each line and the line before it
  decides where a chunk ends.  Chunks of two or more lines count, however short.
* Runs: from every line forwards and backwards, as few lines as hold
  ``min_words`` words, which may be one long line.  Every line of a repeated
  passage of that many words lies in such a run inside the passage, so the
  passage goes from its first line to its last.

Shorter single lines stay unless they lie in such a piece: many repeat by
chance.  Shorter passages go as far as whole chunks fall in them.

Hashes only tell which pieces may repeat.  Those are then compared byte by byte,
and a piece goes only if the very same bytes stand further up.

Null texts stay null and empty ones empty.  A text whose lines all go becomes
empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from cardwatch.llm.columns import let, read_table, without
from cardwatch.llm.phrases import KeyFilter
from cardwatch.llm.repeats import ROW_KEY, attach_places, with_row_key
from cardwatch.llm.storage import stored

MEAN_LINES = 3
MIN_WORDS = 20
BYTES_PER_WORD = 10  # in scripts that put no spaces between words
CHUNK_BYTES = 1 << 25


def pieces(lines: list[bytes], mean_lines: int = MEAN_LINES, min_words: int = MIN_WORDS) -> set[tuple[int, int]]:
    """(first line, line after the last) of every chunk and run of a text."""
    last = len(lines)
    ends = [i for i in range(1, last) if crc32(lines[i - 1], crc32(lines[i - 2]) if i > 1 else 0) % mean_lines == 0]
    found = {(a, b) for a, b in zip([0, *ends], [*ends, last], strict=True) if b - a > 1}
    words = np.cumsum([0, *(max(len(line.split()), len(line) // BYTES_PER_WORD) for line in lines)])
    forwards = np.searchsorted(words, words[:-1] + min_words)
    backwards = np.searchsorted(words, words[1:] - min_words, side="right") - 1
    # A run starts or ends at a line with words, or every one of many blank lines would have its own.
    filled = np.flatnonzero(np.diff(words))
    found.update((a, b) for a, b in zip(filled.tolist(), forwards[filled].tolist(), strict=True) if b <= last)
    found.update((a, b + 1) for b, a in zip(filled.tolist(), backwards[filled].tolist(), strict=True) if a >= 0)
    return found


def _scan(
    docs: DataFrame, text: str, emit: Callable[[pa.RecordBatch, list[tuple], np.ndarray], pa.RecordBatch], schema: StructType | str,
    mean_lines: int, min_words: int,
) -> DataFrame:
    """What ``emit`` makes of the pieces of all texts, some megabytes at a time.

    It gets the other columns of ``docs``, the pieces as (row, first line, number of lines, bytes), and their hashes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others, found, hashes, size = batch.drop_columns([text]), [], [], 0
            for row, value in enumerate(batch.column(text)):
                data = (value.as_py() or "").encode()
                lines = data.split(b"\n")
                starts = np.cumsum([0, *(len(line) + 1 for line in lines)]).tolist()
                for a, b in pieces(lines, mean_lines, min_words):
                    piece = data[starts[a] : starts[b] - 1]
                    found.append((row, a, b - a, piece))
                    hashes.append(blake2b(piece, digest_size=8).digest())
                    size += len(piece)
                    if size > CHUNK_BYTES:
                        yield emit(others, found, np.frombuffer(b"".join(hashes), np.uint64))
                        found, hashes, size = [], [], 0
            if found:
                yield emit(others, found, np.frombuffer(b"".join(hashes), np.uint64))

    return docs.mapInArrow(scan, schema)


def repeated_pieces(docs: DataFrame, text: str, mean_lines: int, min_words: int) -> DataFrame:
    """One row per piece that may repeat: the other columns of ``docs``, its ``place`` and the bytes of the ``piece``.

    Every piece that does repeat is among them, and a few others.
    """

    def count(others: pa.RecordBatch, found: list[tuple], hashes: np.ndarray) -> pa.RecordBatch:
        keys, n = np.unique(hashes, return_counts=True)
        return pa.RecordBatch.from_pydict({"key": keys.view(np.int64), "n": n})

    counted = _scan(docs.select(text), text, count, "key long, n long", mean_lines, min_words)
    repeated = KeyFilter(counted.groupBy("key").agg(F.sum("n").alias("n")).where("n > 1"))
    known = docs.sparkSession.sparkContext.broadcast(repeated)

    def with_bytes(others: pa.RecordBatch, found: list[tuple], hashes: np.ndarray) -> pa.RecordBatch:
        left = [found[i] for i in np.flatnonzero(known.value.holds(hashes)).tolist()]
        rows, firsts, lengths, texts = zip(*left, strict=True) if left else ((), (), (), ())
        kept = others.take(pa.array(rows, pa.int64()))
        added = [pa.array(firsts, pa.int32()), pa.array(lengths, pa.int32()), pa.array(texts, pa.binary())]
        return pa.RecordBatch.from_arrays([*kept.columns, *added], [*kept.schema.names, "first", "length", "piece"])

    schema = StructType([f for f in docs.schema if f.name != text])
    schema = schema.add("first", IntegerType()).add("length", IntegerType()).add("piece", BinaryType())
    found = _scan(docs, text, with_bytes, schema, mean_lines, min_words)
    return found.select(*docs.drop(text).columns, F.struct("first", "length").alias("place"), "piece")


def later_copies(found: DataFrame) -> DataFrame:
    """Row keys and places of every piece whose bytes also stand at an earlier place."""
    place = [*ROW_KEY, "place"]
    firsts = found.groupBy("piece").agg(F.min(F.struct("doc", *place)).alias("first")).select(*[f"first.{c}" for c in place])
    # What is no first place is a later one, so the join needs no bytes and no key of it is frequent.
    return found.select(*place).join(firsts, place, "left_anti")


def _merged(places: Column) -> Column:
    """Overlapping places as ranges (first, end) that share no line."""

    def add(ranges: Column, place: Column) -> Column:
        end = place["first"] + place["length"]
        open_ = F.element_at(ranges, -1)
        joined = F.struct(open_["first"].alias("first"), F.greatest(open_["end"], end).alias("end"))
        apart = (F.size(ranges) == 0) | (F.get(ranges, F.size(ranges) - 1)["end"] < place["first"])
        return F.when(apart, F.concat(ranges, F.array(F.struct(place["first"].alias("first"), end.alias("end"))))).otherwise(
            F.concat(F.slice(ranges, 1, F.greatest(F.size(ranges) - 1, F.lit(0))), F.array(joined))
        )

    return F.aggregate(F.array_sort(places), F.array().cast("array<struct<first: int, end: int>>"), add)


def remove_repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mean_lines: int = MEAN_LINES,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """``docs`` with later copies of repeated passages cut out of ``text``, and ``n_removed_lines``."""
    keyed = with_row_key(without(docs, "n_removed_lines"), doc_id, text)
    texts = keyed.select(*ROW_KEY, F.col(doc_id).alias("doc"), F.col(text).alias("__text"))
    found = stored(repeated_pieces(texts, "__text", mean_lines, min_words), "repeated_pieces")
    found = attach_places(keyed, later_copies(found))

    covered = F.flatten(F.transform(_merged(F.col("__places")), lambda r: F.sequence(r["first"], r["end"] - 1)))
    rest = let(
        F.split(F.col(text), "\n"),
        lambda all_: let(
            F.array_except(F.sequence(F.lit(0), F.size(all_) - 1), covered),
            lambda kept: F.struct(
                F.array_join(F.transform(kept, lambda i: F.get(all_, i)), "\n").alias("text"),
                (F.size(all_) - F.size(kept)).alias("lines"),
            ),
        ),
    )
    cleaned = found.withColumn("__rest", F.when(F.col("__places").isNotNull(), rest))
    return cleaned.select(
        *[F.coalesce("__rest.text", F.col(text)).alias(c) if c == text else F.col(f"`{c}`")
          for c in without(keyed, *ROW_KEY).columns],
        F.coalesce("__rest.lines", F.lit(0)).cast("long").alias("n_removed_lines"),
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text after repeated passages of whole lines were removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
