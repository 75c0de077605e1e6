"""Phrases whose words occur together far more often than apart, per language.

The texts are cut into words twice: to count the words, and to store the hashes
of the frequent ones in their order.  All later passes read these hashes.

Counting goes by candidates.  A phrase can only be frequent if all its shorter
parts are, so one pass for each length narrows the candidates down, from
frequent words to phrases of four.  What a pass has to know of those
before fits into a bitmap of fixed size; keys that share a bit can only add
candidates, never lose one.

These passes count hashes.  The words behind a frequent one are sent by a single
part of the texts, the one where it was counted most, so that the rows sent grow
with the number of phrases and not with the number of their places.  Phrases that
this part lacks, as when rows moved between passes, are then sent from everywhere.

The candidates are then packed into double-array tries of bounded size.  Each
is sent to all tasks, which move every position of their texts through it
together and add up how often each phrase was reached.  More candidates mean
more tries, and each trie reads the stored words once.

A phrase's score is the better bound of its weakest cut: twice its own count
against the counts of both parts, in parts per million.  A phrase that mostly
occurs inside a longer one is left out.

Null texts hold no words, and texts without a language share the language
``und``.  Rows that repeat count each time.  Without frequent phrases the result
is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table
from cardwatch.llm.phrase_trie import (
    MAX_WORDS, TRIE_PHRASES, Words, build_trie, longer_keys, pack_words, unpack_words, words_in_chunks,
)
from cardwatch.llm.storage import stored

FILTER_BITS = 27
CHUNK_ROWS = 1 << 11  # of packed words
PART_STEP = 0x9E3779B1  # odd, so that a key has another bit in each part of the texts
MIN_COUNT = 30
INSIDE_PERCENT = 80
PHRASES_PER_LANGUAGE = 2000

_PARTS = [f"w{i + 1}" for i in range(MAX_WORDS)]


def _scan_texts(docs: DataFrame, emit: Callable[[str, Words], dict[str, np.ndarray | list]], schema: str) -> DataFrame:
    """What ``emit`` finds in the words of all texts, some megabytes of one language at a time."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_language = batch.sort_by("lang")
            pairs = zip(by_language["lang"].to_pylist(), (t.as_py() for t in by_language["text"]), strict=True)
            for language, words in words_in_chunks(pairs):
                if len(words.keys):
                    yield pa.RecordBatch.from_pydict(emit(language, words))

    return docs.select(F.col("lang").cast("string"), "text").mapInArrow(scan, schema)


def _scan(runs: DataFrame, emit: Callable[[Words], dict[str, np.ndarray | list]], schema: str) -> DataFrame:
    """What ``emit`` finds in the frequent words of all texts, some megabytes at a time."""

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CHUNK_ROWS):
                yield pa.RecordBatch.from_pydict(emit(unpack_words(batch["words"][first : first + CHUNK_ROWS].to_pylist())))

    return runs.mapInArrow(scan, schema)


def _signed(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint64).view(np.int64)


class KeyFilter:
    """A bitmap of at most 2^27 bits that holds every key given to it, and now and then another."""

    def __init__(self, keys: DataFrame):
        bit = F.col("key").bitwiseAND((1 << FILTER_BITS) - 1)
        lanes = keys.groupBy(F.shiftright(bit, 5).alias("lane")).agg(
            F.expr("bit_or(shiftleft(1L, cast(key & 31 as int)))").alias("bits")
        )
        rows = lanes.toArrow()  # at most 2^22 rows, whatever the number of keys
        self.lanes = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
        self.lanes[rows["lane"].to_numpy()] = rows["bits"].to_numpy()

    def add(self, other: KeyFilter) -> None:
        self.lanes |= other.lanes

    def holds(self, keys: np.ndarray) -> np.ndarray:
        bits = keys & np.uint64((1 << FILTER_BITS) - 1)
        return (self.lanes[bits >> np.uint64(5)] >> (bits & np.uint64(31)).astype(np.uint32)) & 1 == 1


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language."""

    def emit(language: str, words: Words) -> dict:
        keys, first, many = np.unique(words.keys, return_index=True, return_counts=True)
        texts = [words.data[a:b] for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist(), strict=True)]
        return {"lang": [language] * len(keys), "word": pa.array(texts, pa.binary()).cast(pa.string()), "key": _signed(keys), "n": many}

    found = _scan_texts(docs, emit, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def frequent_runs(docs: DataFrame, known: KeyFilter) -> DataFrame:
    """The hashes of all known words that stand next to each other, packed into ``words``."""
    known_words = docs.sparkSession.sparkContext.broadcast(known)
    return _scan_texts(docs, lambda language, words: {"words": pa.array(pack_words(words, known_words.value.holds(words.keys)), pa.binary())}, "words binary")


def _phrases(words: Words, known: KeyFilter, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 2 to ``longest``, the phrases whose shorter parts are all known: first words and keys."""
    follows = words.follows()
    keys = longer_keys(np.uint64(0), words.keys)
    shorter = np.ones(len(keys), bool)
    for length in range(2, longest + 1):
        if length > 2:
            shorter = np.zeros(len(keys), bool)
            shorter[at] = known.holds(keys[at])
        at = np.flatnonzero(shorter[:-1] & shorter[1:] & follows)
        keys[at] = longer_keys(keys[at], words.keys[at + length - 1])
        yield at, keys[at]


def frequent_keys(runs: DataFrame, known: KeyFilter, length: int, min_count: int) -> DataFrame:
    """The frequent phrases of one length: ``key``, and the ``part`` of the texts where it was counted most."""
    known_parts = runs.sparkSession.sparkContext.broadcast(known)

    def emit(words: Words) -> dict:
        *_, (_, keys) = _phrases(words, known_parts.value, length)
        keys, many = np.unique(keys, return_counts=True)
        return {"key": _signed(keys), "n": many}

    found = _scan(runs, emit, "key long, n long").withColumn("part", F.spark_partition_id())
    counted = found.groupBy("key").agg(F.sum("n").alias("n"), F.max_by("part", "n").alias("part"))
    return counted.where(F.col("n") >= min_count).select("key", "part")


def words_of_phrases(runs: DataFrame, known: KeyFilter, wanted: DataFrame, part_step: int = PART_STEP) -> DataFrame:
    """``key`` and word hashes of the wanted phrases, each from its own part of the texts, or from all if the step is 0."""
    in_part = F.col("key").bitwiseXOR(F.col("part").cast("long") * F.lit(part_step).cast("long"))
    filters = runs.sparkSession.sparkContext.broadcast((known, KeyFilter(wanted.select(in_part.alias("key")))))

    def emit(words: Words) -> dict:
        known, sent_here = filters.value
        found = []
        for length, (at, keys) in enumerate(_phrases(words, known, MAX_WORDS), 2):
            here = sent_here.holds(keys ^ np.uint64(TaskContext.get().partitionId() * part_step))
            keys, first = np.unique(keys[here], return_index=True)
            first = at[here][first]
            found.append([keys, *(words.keys[first + i] if i < length else np.zeros_like(keys) for i in range(MAX_WORDS))])
        columns = map(np.concatenate, zip(*found, strict=True))
        return {name: _signed(column) for name, column in zip(["key", *_PARTS], columns, strict=True)}

    found = _scan(runs, emit, "key long, " + ", ".join(f"{name} long" for name in _PARTS))
    return found.distinct().join(wanted.select("key"), "key", "left_semi")


def candidate_phrases(runs: DataFrame, known: KeyFilter, min_count: int) -> DataFrame:
    """Every frequent phrase: its ``key`` and the hashes of its words, 0 behind the last.

    ``known`` holds the frequent words, and then also the phrases.
    """
    wanted = stored(frequent_keys(runs, known, 2, min_count), "frequent_phrases")
    for length in range(3, MAX_WORDS + 1):
        known.add(KeyFilter(wanted))
        wanted = wanted.union(stored(frequent_keys(runs, known, length, min_count), "frequent_phrases"))
    found = stored(words_of_phrases(runs, known, wanted), "phrase_candidates")
    missing = wanted.join(found, "key", "left_anti")
    if missing.isEmpty():
        return found
    return found.union(stored(words_of_phrases(runs, known, missing, part_step=0), "phrase_candidates"))


def count_phrases(runs: DataFrame, candidates: DataFrame, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """How often each candidate occurs: ``candidates`` with ``n``."""
    tries = -(-candidates.count() // trie_phrases)
    share = F.pmod(F.xxhash64("key"), F.lit(max(1, tries)))
    counted = candidates.limit(0).select("key", F.lit(0).cast("long").alias("n"))
    for number in range(tries):
        own = candidates.where(share == number).toArrow()  # about trie_phrases rows
        keys = own["key"].to_numpy()
        phrases = np.stack([own[name].to_numpy().view(np.uint64) for name in _PARTS], axis=1)
        trie = runs.sparkSession.sparkContext.broadcast((keys, build_trie(phrases)))

        def emit(words: Words, trie=trie) -> dict:
            keys, automaton = trie.value
            many = automaton.count(words)
            return {"key": keys[many > 0], "n": many[many > 0]}

        counted = counted.union(_scan(runs, emit, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")))
    return candidates.join(counted, "key")


def _with_words(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases' words as text: (lang, words, n)."""
    for part in _PARTS:
        text = words.select(F.col("key").alias(part), F.struct("lang", "word").alias(f"{part}_text"))
        phrases = phrases.join(text, part, "left")
    texts = F.array(*[F.col(f"{part}_text.word") for part in _PARTS])
    return phrases.select(F.col("w1_text.lang").alias("lang"), F.array_compact(texts).alias("words"), "n")


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase at its weakest cut: (lang, words, phrase, a, l, r, score)."""
    counts = stored(
        phrases.select("lang", _text(F.col("words")).alias("part"), "n").union(words.select("lang", F.col("word").alias("part"), "n")),
        "phrase_counts",
    )
    cut = phrases.select("lang", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns({"first": _text(F.expr("slice(words, 1, k)")), "rest": _text(F.expr("slice(words, k + 1, size(words))"))})
    for part, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(counts.select("lang", F.col("part").alias(part), F.col("n").alias(count)), ["lang", part])
    # Decimals hold these products exactly at any size of corpus.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cut.withColumn("score", score).groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    return weakest.select("lang", "words", _text(F.col("words")).alias("phrase"), "a", "cut.l", "cut.r", "cut.score")


def drop_inner_phrases(phrases: DataFrame, percent: int = INSIDE_PERCENT) -> DataFrame:
    """``phrases`` without those that stand inside one longer phrase in at least ``percent`` of their places."""
    spans = F.flatten(F.transform(
        F.sequence(F.lit(2), F.size("words") - 1),
        lambda length: F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda i: _text(F.slice("words", i, length))),
    ))
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(spans).alias("phrase"), F.col("a").alias("outer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    mostly = F.expr(f"cast(outer as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {int(percent)}")
    return phrases.join(most, ["lang", "phrase"], "left").where(F.col("outer").isNull() | ~mostly).drop("outer")


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, per_language: int = PHRASES_PER_LANGUAGE, trie_phrases: int = TRIE_PHRASES
) -> DataFrame:
    """The strongest phrases of each language, ranked; ``docs`` has ``text`` and ``lang``."""
    all_words = stored(count_words(docs), "word_counts")
    words = all_words.where(F.col("n") >= min_count)
    known = KeyFilter(words)
    runs = stored(frequent_runs(docs, known), "frequent_runs")
    candidates = candidate_phrases(runs, known, min_count)
    counted = count_phrases(runs, candidates, trie_phrases).where(F.col("n") >= min_count)
    phrases = stored(_with_words(counted, words), "phrases")
    left = drop_inner_phrases(score_phrases(phrases, words))
    # Each share of a language first ranks its own phrases, so that no task sorts them all.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))).orderBy(*best)
    left = left.withColumn("rank", F.row_number().over(in_share)).where(F.col("rank") <= per_language)
    left = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return left.where(F.col("rank") <= per_language).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the folder's documents."""
    return collocations(read_table(spark, data_dir, "documents"))
