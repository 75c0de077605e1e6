"""Score documents by cross-entropy difference between two n-gram models.

A target model counts the texts that a user wants more of, a background model
counts all texts.  Both read UTF-8 bytes, so they share one vocabulary.  The
counts are a stored table with one row for every four-byte gram that occurs,
which grows with the corpus; contexts, pairs and single bytes are sums over it.
Background counts are scaled to the target's size, so that both models smooth
alike.  A document's score is its mean loss per byte under the target model
minus that under the background model: lower is closer to the target.  A text
that was counted is judged without its own counts, or every target text would
look like the target.

To score, texts are put in blocks of some megabytes, and each block is joined
to the counts of its own grams, so no task holds the whole table.

Null and empty texts have no tokens and no score.  Without any other target
text both models are equal and the score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from cardwatch.llm.columns import read_table, without
from cardwatch.llm.storage import stored

PIECE_BYTES = 1 << 20
BLOCK_BYTES = 1 << 23
MODELS = ("target", "background")
COUNTS = ("target", "background", "context_target", "context_background")
STRENGTH = 4.0  # how many observations the shorter context counts for
BROADCAST_ROWS = 1_000_000  # labelled ids sent to every executor, 8 MB


def grams(text: str | None) -> Iterator[np.ndarray]:
    """The four-byte gram that ends at each byte, as a number; a text starts after line breaks."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    for at in range(0, len(data), PIECE_BYTES):
        byte = np.concatenate((np.full(3, 10, np.uint32), data[at : at + PIECE_BYTES].astype(np.uint32)))
        yield byte[:-3] << 24 | byte[1:-2] << 16 | byte[2:-1] << 8 | byte[3:]


def count_grams(docs: DataFrame, text: str, is_target: str) -> DataFrame:
    """(gram, target, background) counts of all texts; each task adds up some megabytes at a time."""

    def added_up(found: list[np.ndarray], wanted: list[np.ndarray]) -> pa.RecordBatch:
        gram, background = np.unique(np.concatenate(found), return_counts=True)
        target = np.zeros(len(gram), np.int64)
        if wanted:
            some, n = np.unique(np.concatenate(wanted), return_counts=True)
            target[np.searchsorted(gram, some)] = n
        columns = [pa.array(gram.astype(np.int64)), pa.array(target), pa.array(background.astype(np.int64))]
        return pa.RecordBatch.from_arrays(columns, ["gram", "target", "background"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, wanted, size = [], [], 0
        for batch in batches:
            for value, target in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                for piece in grams(value.as_py()):
                    found.append(piece)
                    if target:
                        wanted.append(piece)
                    size += len(piece)
                    if size >= BLOCK_BYTES:
                        yield added_up(found, wanted)
                        found, wanted, size = [], [], 0
        if found:
            yield added_up(found, wanted)

    counted = docs.select(F.col(text), F.col(is_target)).mapInArrow(count, "gram long, target long, background long")
    return counted.groupBy("gram").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def train(docs: DataFrame, is_target: str, text: str = "text") -> DataFrame:
    """The stored counts of the target and the background model, one row a gram.

    ``is_target`` names a boolean column; null counts as false.
    """
    return stored(count_grams(docs, text, is_target), "gram_counts")


def with_contexts(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``wanted`` (distinct ``gram``) with the counts of each gram and of its first three bytes."""
    context = F.shiftright("gram", 8)
    sums = counts.groupBy(context.alias("context")).agg(*[F.sum(m).alias(f"context_{m}") for m in MODELS])
    known = wanted.join(counts, "gram", "left").withColumn("context", context).join(sums, "context", "left")
    return known.select("gram", *[F.coalesce(c, F.lit(0)).alias(c) for c in COUNTS])


def pair_counts(counts: DataFrame) -> np.ndarray:
    """Counts of two neighbouring bytes in both models: 2 x 256 x 256 numbers, however large the corpus."""
    pair = F.col("gram").bitwiseAND(0xFFFF).alias("pair")
    rows = counts.groupBy(pair).agg(*[F.sum(m).alias(m) for m in MODELS]).toPandas()
    pairs = np.zeros((2, 1 << 16), np.int64)
    pairs[:, rows["pair"].to_numpy(np.int64)] = rows[list(MODELS)].to_numpy(np.int64).T
    return pairs.reshape(2, 256, 256)


def own_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of a text, and how often each occurs."""
    found = [np.unique(piece, return_counts=True) for piece in grams(text)]
    if len(found) == 1:
        return found[0]
    gram, at = np.unique(np.concatenate([np.empty(0, np.uint32), *[g for g, _ in found]]), return_inverse=True)
    return gram, np.bincount(at, np.concatenate([np.empty(0), *[n for _, n in found]]), len(gram)).astype(np.int64)


class ByteModels:
    """The loss of texts under both models, backing off from four bytes to two to one."""

    def __init__(self, pairs: np.ndarray):
        self.pairs, self.starts, self.ends, self.sizes = pairs, pairs.sum(2), pairs.sum(1), pairs.sum((1, 2))

    def losses(self, gram: np.ndarray, n: np.ndarray, seen: np.ndarray, counted: tuple[bool, bool]) -> list[float]:
        """Mean loss of a text of ``n`` times each ``gram`` under the target and the background model.

        ``seen`` holds the columns ``COUNTS`` of its grams; ``counted`` says
        which models have counted the text itself, which is then left out.
        """

        def own(key: np.ndarray) -> np.ndarray:
            _, at = np.unique(key, return_inverse=True)
            return np.bincount(at, n)[at]

        start, end = gram >> 8 & 0xFF, gram & 0xFF
        mine = [n, own(gram >> 8), own(gram & 0xFFFF), own(start), own(end), n.sum()]
        levels = []
        for m in range(2):
            all_ = [seen[m], seen[2 + m], self.pairs[m, start, end], self.starts[m, start], self.ends[m, end], self.sizes[m]]
            levels.append([a - o if counted[m] else a for a, o in zip(all_, mine, strict=True)])
        target, background = levels
        size = target[-1] or background[-1]
        models = [target if target[-1] else background, background]
        found = []
        for four, three, two, before, one, total in models:
            scale = size / total if total else 0.0
            single = (scale * one + 1) / (size + 256)
            pair = (scale * two + STRENGTH * single) / (scale * before + STRENGTH)
            found.append(float(-n @ np.log((scale * four + STRENGTH * pair) / (scale * three + STRENGTH)) / n.sum()))
        return found


def in_blocks(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``__block``, a number that neighbouring texts of about ``BLOCK_BYTES`` share."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            blocks = []
            for value in batch.column(text):
                if size >= BLOCK_BYTES:
                    block, size = block + 1, 0
                blocks.append(block)
                size += len(value.as_py() or "")
            columns = [*batch.columns, pa.array(blocks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "__block"])

    return docs.mapInArrow(number, StructType([*docs.schema]).add("__block", LongType()))


def score_texts(docs: DataFrame, counts: DataFrame, text: str = "text", is_target: str | None = None) -> DataFrame:
    """``docs`` with n_tokens, target_loss, background_loss and their difference ``score``.

    Name ``is_target`` where ``docs`` are the texts that were counted with it,
    so that each is judged by the others; leave it out for new texts.
    """

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(block: int, found: list[np.ndarray]) -> pa.RecordBatch:
            gram = np.unique(np.concatenate(found)).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), block)), pa.array(gram)], ["__block", "gram"])

        now, found, size = None, [], 0
        for batch in batches:
            for block, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if found and (block != now or size >= BLOCK_BYTES):
                    yield row(now, found)
                    found, size = [], 0
                now = block
                for piece in grams(value.as_py()):
                    found.append(piece)
                    size += len(piece)
        if found:
            yield row(now, found)

    def losses(texts: pa.Table, table: pa.Table) -> pa.Table:
        models = ByteModels(pairs.value)
        order = np.argsort(table["gram"].to_numpy())
        known = table["gram"].to_numpy()[order]
        seen = np.array([table[c].to_numpy()[order] for c in COUNTS])
        targets = texts[is_target].to_pylist() if is_target else [None] * len(texts)
        rows = []
        for value, target in zip(texts[text], targets, strict=True):
            gram, n = own_grams(value.as_py())
            at = np.searchsorted(known, gram.astype(np.int64))
            counted = (bool(target), is_target is not None)
            rows.append((int(n.sum()), *(models.losses(gram, n, seen[:, at], counted) if len(n) else (None, None))))
        kept = texts.drop_columns(["__block"])
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.Table.from_arrays([*kept.columns, *columns], [*kept.column_names, *added])

    added = ["n_tokens", "target_loss", "background_loss"]
    types = [pa.int64(), pa.float64(), pa.float64()]
    rest = without(docs, *added, "score")
    blocks = stored(in_blocks(rest, text), "text_blocks")
    wanted = blocks.select("__block", text).mapInArrow(needed, "__block long, gram long").distinct()
    wanted = stored(wanted, "block_grams")
    own = wanted.join(with_contexts(wanted.select("gram").distinct(), counts), "gram")
    pairs = docs.sparkSession.sparkContext.broadcast(pair_counts(counts))
    schema = StructType([*rest.schema, *StructType.fromDDL("n_tokens long, target_loss double, background_loss double")])
    scored = blocks.groupBy("__block").cogroup(own.groupBy("__block")).applyInArrow(losses, schema)
    return scored.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def score_against_target(docs: DataFrame, is_target: str, text: str = "text") -> DataFrame:
    """``docs`` scored by models of its other texts, see ``train`` and ``score_texts``."""
    return score_texts(docs, train(docs, is_target, text), text, is_target)


def documents_by_likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's loss difference, with documents labelled as good quality for a target."""
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id").distinct()
    good = good.select("doc_id", F.lit(True).alias("is_target"))
    if good.count() <= BROADCAST_ROWS:
        good = F.broadcast(good)  # else the join has to shuffle all texts
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left")
    return score_against_target(docs, "is_target").drop("text", "is_target")
