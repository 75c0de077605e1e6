"""Exact byte-level BPE with a compiled lexicon of the corpus's frequent words.

The most frequent words of the corpus are encoded once and compiled into a
minimal acyclic transducer: a shared-prefix, shared-suffix automaton whose
outputs add up to the word's place in a table of id sequences.  It is written
as flat arrays that every executor maps into memory.  Texts look their words
up there; words that it lacks go through the vocabulary's merges.  Ids equal
those of the ``tokenizers`` library for the same vocabulary file, and decoding
gives the text back.

A null text encodes like an empty one, to no ids.
"""

from __future__ import annotations

import atexit
import functools
import hashlib
import heapq
import itertools
import json
import os
import shutil
import tempfile
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table, without
from cardwatch.llm.storage import stored

VOCABULARY_FILE = "byte_bpe_50k.json"
LEXICON_WORDS = 200_000
CHUNK_CHARS = 4_000_000
KNOWN_UNITS = 500_000
SHORT_WORD = 32
MERGED_TOGETHER = 1 << 13

_SPACE = r"\t-\r \x85\xA0  -     　"
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
_UNIT = regex.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PAIRED_SPACES = [f"{c} " for c in map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])]
_ASCII_PAIRS = [pair for pair in _PAIRED_SPACES if pair.isascii()]
_NONE = (1 << 60, -1)  # ranks behind every merge
_END = 256  # the symbol that closes a word in the automaton


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Token bytes by id, merges as (left id, right id) -> (rank, merged id), and special tokens."""

    tokens: list[bytes]
    merges: dict[tuple[int, int], tuple[int, int]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        letters, ids = byte_letters(), stored["model"]["vocab"]
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, number in ids.items():
            tokens[number] = bytes(letters[c] for c in token)
        for token, number in special.items():
            tokens[number] = token.encode()
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        return cls(tokens, merges, special)

    @functools.cached_property
    def of_byte(self) -> list[int]:
        single = {t[0]: number for number, t in enumerate(self.tokens) if len(t) == 1}
        return [single[b] for b in range(256)]

    @functools.cached_property
    def special_pattern(self) -> regex.Pattern | None:
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: merge the pair of lowest rank, leftmost first, while there is one."""
        if len(word) > 100:
            return self._merge_long(word)
        ids = [self.of_byte[b] for b in word]
        find = self.merges.get
        ranks = [find(pair, _NONE) for pair in itertools.pairwise(ids)]
        while ranks and (best := min(ranks)) != _NONE:
            i = ranks.index(best)
            ids[i : i + 2] = [best[1]]
            del ranks[i]
            if i:
                ranks[i - 1] = find((ids[i - 1], ids[i]), _NONE)
            if i < len(ranks):
                ranks[i] = find((ids[i], ids[i + 1]), _NONE)
        return ids

    @functools.cached_property
    def merge_table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The merges as arrays: sorted pairs, the rank of each, and the merged id by rank."""
        pairs = np.array([left << 32 | right for left, right in self.merges], np.int64)
        ranks, merged = np.array(list(self.merges.values()), np.int64).reshape(-1, 2).T
        by_rank = np.zeros(ranks.max(initial=-1) + 1, np.int64)
        by_rank[ranks] = merged
        order = np.argsort(pairs)
        return pairs[order], ranks[order], by_rank

    def merge_all(self, words: Sequence[bytes]) -> list[list[int]]:
        """Ids of many words; short ones take their merges together, step by step."""
        out: list[list[int]] = [[]] * len(words)
        together = []
        for i, word in enumerate(words):
            if self.merges and 1 < len(word) <= SHORT_WORD:
                together.append(i)
            else:
                out[i] = self.merge(word)
        together.sort(key=lambda i: len(words[i]))
        for start in range(0, len(together), MERGED_TOGETHER):
            part = together[start : start + MERGED_TOGETHER]
            for i, ids in zip(part, self._merge_together([words[i] for i in part]), strict=True):
                out[i] = ids
        return out

    def _merge_together(self, words: Sequence[bytes]) -> Iterator[list[int]]:
        pairs, rank_of, by_rank = self.merge_table

        def ranks_of(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            key = left << 32 | right
            place = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
            return np.where(pairs[place] == key, rank_of[place], _NONE[0])

        # One row per word, with -1 behind its last id; a pair with -1 has no rank.
        width = max(map(len, words)) + 1
        column = np.arange(width)
        letters = np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ids = np.where(column < sizes[:, None], np.array(self.of_byte, np.int64)[letters], -1)
        ranks = np.full(ids.shape, _NONE[0])
        ranks[:, :-1] = ranks_of(ids[:, :-1], ids[:, 1:])
        merged, word = np.full(ids.shape, -1), np.arange(len(words))
        while len(word):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(word)), best]
            going = lowest != _NONE[0]
            merged[word[~going]] = ids[~going]
            word, ids, ranks, best, lowest = word[going], ids[going], ranks[going], best[going], lowest[going]
            row = np.arange(len(word))
            ids[row, best] = by_rank[lowest]
            # The right one of the pair goes, and what follows moves up; the last column is always free.
            source = np.minimum(column + (column > best[:, None]), width - 1)
            ids, ranks = np.take_along_axis(ids, source, 1), np.take_along_axis(ranks, source, 1)
            ranks[row, best] = ranks_of(ids[row, best], ids[row, best + 1])
            row, best = row[best > 0], best[best > 0]
            ranks[row, best - 1] = ranks_of(ids[row, best - 1], ids[row, best])
        flat = merged[merged >= 0].tolist()
        ends = np.cumsum((merged >= 0).sum(axis=1)).tolist()
        return (flat[a:b] for a, b in itertools.pairwise([0, *ends]))

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a queue of pairs, whose cost grows with the length and not its square."""
        ids: list[int] = [self.of_byte[b] for b in word]
        merges, n = self.merges, len(word)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = [(merges[p][0], i, p) for i, p in enumerate(itertools.pairwise(ids)) if p in merges]
        heapq.heapify(queue)

        def offer(i: int, j: int) -> None:
            if (pair := (ids[i], ids[j])) in merges:
                heapq.heappush(queue, (merges[pair][0], i, pair))

        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j >= n or (ids[i], ids[j]) != pair:
                continue
            ids[i], ids[j], after[i] = merges[pair][1], -1, after[j]
            if after[i] < n:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [i for i in ids if i >= 0]


def minimal_automaton(words: Sequence[bytes]) -> np.ndarray:
    """Transitions of the smallest acyclic automaton of sorted, distinct words.

    The rows of the array are keys, targets and outputs, sorted by key, where
    key = state * 257 + symbol.  A word's outputs, closing symbol included, sum
    to its place.
    """
    register: dict[tuple, int] = {(): 0}
    states: list[tuple] = [()]
    sizes = [1]  # words that a state leads to
    path: list[list[tuple[int, int]]] = [[]]  # open states of the word read last
    last: list[int] = []

    def close(depth: int) -> None:
        while len(path) > depth:
            arcs = tuple(path.pop())
            if arcs not in register:
                register[arcs] = len(states)
                states.append(arcs)
                sizes.append(sum(sizes[target] for _, target in arcs))
            if path:
                path[-1].append((last[len(path) - 1], register[arcs]))

    for word in words:
        symbols = [*word, _END]
        shared = next((i for i, (a, b) in enumerate(zip(last, symbols)) if a != b), min(len(last), len(symbols)))
        close(shared + 1)
        last = symbols
        path.extend([] for _ in symbols[shared:])
    close(1)
    start = len(states)
    states.append(tuple(path[0]))
    rows = []
    for state, arcs in enumerate(states):
        passed = 0
        for symbol, target in arcs:
            rows.append(((0 if state == start else state) * 257 + symbol, target, passed))
            passed += sizes[target]
    # The start takes number 0, which the closed state, having no arcs, leaves free.
    return np.array(sorted(rows), np.int64).reshape(-1, 3).T.copy()


def look_up(automaton: np.ndarray, words: Sequence[bytes]) -> np.ndarray:
    """The place of each word in the lexicon, or -1; all words advance together."""
    places = np.full(len(words), -1, np.int64)
    if not automaton.size or not words:
        return places
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join(words) + b"\0", np.uint8).astype(np.int64)
    at = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    alive, state, total, step = np.arange(len(words)), np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
    keys, targets, outputs = automaton
    while len(alive):
        closing = sizes[alive] == step
        key = state * 257 + np.where(closing, _END, letters[np.minimum(at[alive] + step, len(letters) - 1)])
        arc = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        found = keys[arc] == key
        total = total + outputs[arc]
        done = found & closing
        places[alive[done]] = total[done]
        go = found & ~closing
        alive, state, total, step = alive[go], targets[arc[go]], total[go], step + 1
    return places


@dataclass
class Lexicon:
    """The automaton of frequent words and, by place, where their ids start in ``ids``."""

    automaton: np.ndarray
    starts: np.ndarray
    ids: np.ndarray

    @classmethod
    def compile(cls, vocabulary: Vocabulary, words: Sequence[str]) -> Lexicon:
        ordered = sorted({w.encode() for w in words})
        encoded = vocabulary.merge_all(ordered)
        starts = np.concatenate(([0], np.cumsum([len(e) for e in encoded]))).astype(np.int64)
        return cls(minimal_automaton(ordered), starts, np.array([i for e in encoded for i in e], np.int32))

    def save(self, folder: str, name: str) -> list[str]:
        paths = [os.path.join(folder, f"{name}-{part}.npy") for part in ("automaton", "starts", "ids")]
        for path, values in zip(paths, (self.automaton, self.starts, self.ids), strict=True):
            np.save(path, values)
        return paths

    @classmethod
    def mapped(cls, paths: Sequence[str]) -> Lexicon:
        return cls(*(np.load(path, mmap_mode="r") for path in paths))


def units(text: str) -> list[str]:
    """Cut a text where a token always ends: before a space that follows other text.

    Equal units split into equal words wherever they stand, so each distinct
    one needs splitting once.
    """
    if any(pair in text for pair in (_ASCII_PAIRS if text.isascii() else _PAIRED_SPACES)):
        return _UNIT.findall(text)
    first, *others = text.split(" ")
    return [first, *map(" ".__add__, others)]


class Encoder:
    """Encodes texts by lexicon, and by merges where the lexicon lacks a word.

    Each distinct unit of text is resolved once and its ids are kept while
    there are at most about ``KNOWN_UNITS`` of them.
    """

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(itertools.count().__next__)
        self.starts, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)

    def _ids_of(self, words: Sequence[bytes]) -> Iterator[Sequence[int]]:
        ids, starts = self.lexicon.ids, self.lexicon.starts
        places = look_up(self.lexicon.automaton, words)
        known = places[places >= 0]
        bounds = zip(starts[known].tolist(), starts[known + 1].tolist(), strict=True)
        merged = iter(self.vocabulary.merge_all([words[i] for i in np.flatnonzero(places < 0).tolist()]))
        for place in places.tolist():
            yield ids[slice(*next(bounds))].tolist() if place >= 0 else next(merged)

    def _learn(self) -> None:
        """Resolve the units that were numbered since the last call."""
        new = list(itertools.islice(self.number, len(self.starts) - 1, None))
        if not new:
            return
        special = self.vocabulary.special
        split = [[unit] if unit in special else SPLIT.findall(unit) for unit in new]
        place = {word: i for i, word in enumerate(dict.fromkeys(itertools.chain.from_iterable(split)))}
        ids = list(self._ids_of([word.encode() for word in place]))
        for name in special.keys() & place.keys():
            ids[place[name]] = [special[name]]
        joined = [ids[place[words[0]]] if len(words) == 1 else [i for word in words for i in ids[place[word]]] for words in split]
        sizes = np.fromiter(map(len, joined), np.int64, len(joined))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(sizes)))
        added = np.fromiter(itertools.chain.from_iterable(joined), np.int32, int(sizes.sum()))
        self.ids = np.concatenate((self.ids, added))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; texts are taken together up to ``CHUNK_CHARS`` characters."""
        chunk: list[str] = []
        size = 0
        for text in texts:
            chunk.append(text or "")
            size += len(chunk[-1])
            if size >= CHUNK_CHARS:
                yield from self._encode(chunk)
                chunk, size = [], 0
        yield from self._encode(chunk)

    def _encode(self, texts: Sequence[str]) -> Iterator[np.ndarray]:
        if len(self.number) > KNOWN_UNITS:
            self._forget()
        pattern, number = self.vocabulary.special_pattern, self.number.__getitem__
        order: list[int] = []
        ends = [0]
        for text in texts:
            for i, part in enumerate(pattern.split(text) if pattern else [text]):
                order.extend([number(part)] if i % 2 else map(number, units(part)))
            ends.append(len(order))
        self._learn()
        at = np.array(order, np.int64)
        n = self.starts[at + 1] - self.starts[at]
        out = np.concatenate(([0], np.cumsum(n)))
        flat = self.ids[np.repeat(self.starts[at] - out[:-1], n) + np.arange(out[-1])]
        for a, b in itertools.pairwise(ends):
            yield flat[out[a] : out[b]]


def decode(tokens: np.ndarray, ids: np.ndarray) -> str:
    """The text of some ids; ``tokens`` holds each id's bytes."""
    return b"".join(tokens[ids].tolist()).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, text: str = "text", n: int = LEXICON_WORDS) -> list[str]:
    """At most the ``n`` most frequent words of all texts, as the split pattern cuts them.

    Words that are about equally frequent are listed together or not at all.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            words: Counter[str] = Counter()
            for unit, n in counts.items():
                for word in SPLIT.findall(unit):
                    words[word] += n
            counts.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for value in batch.column(0):
                counts.update(units(value.as_py() or ""))
                if len(counts) > KNOWN_UNITS:
                    yield flush()
        yield flush()

    counted = docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
    total = counted.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1 and length(word) < 64")
    total = stored(total.withColumn("step", F.floor(F.log2("n") * 16)), "word_counts")
    # Counts on a scale of a few hundred steps tell how far down the list goes, so only listed words are collected.
    steps = sorted(total.groupBy("step").count().collect(), reverse=True)
    listed = sum(so_far <= n for so_far in itertools.accumulate(r["count"] for r in steps))
    return [r["word"] for r in total.where(F.col("step") >= steps[listed - 1]["step"]).select("word").collect()] if listed else []


def _shipped(spark: SparkSession, lexicon: Lexicon) -> list[str]:
    """Send the lexicon's files to every executor, later ones included; their names there."""
    folder = tempfile.mkdtemp(prefix="lexicon-")
    atexit.register(shutil.rmtree, folder, True)
    paths = lexicon.save(folder, uuid.uuid4().hex)
    for path in paths:
        spark.sparkContext.addFile(path)
    return [os.path.basename(path) for path in paths]


def encode_and_decode(
    docs: DataFrame, vocabulary_path: str, text: str = "text", lexicon_words: int = LEXICON_WORDS, with_ids: bool = True
) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids`` (unless left out), ``ids_sha256`` and ``decoded_sha256``.

    ``ids_sha256`` covers the ids as little-endian 32-bit integers and
    ``decoded_sha256`` the text decoded from them.
    """
    spark = docs.sparkSession
    vocabulary = Vocabulary.from_file(vocabulary_path)
    files = _shipped(spark, Lexicon.compile(vocabulary, frequent_words(docs, text, lexicon_words)))
    shared = spark.sparkContext.broadcast(vocabulary)
    ready: list = []

    @F.pandas_udf("n_tokens long, ids array<int>, ids_sha256 string, decoded_sha256 string")
    def run(texts: pd.Series) -> pd.DataFrame:
        if not ready:
            tokens = np.array(shared.value.tokens, dtype=object)
            ready.extend([Encoder(shared.value, Lexicon.mapped([SparkFiles.get(f) for f in files])), tokens])
        encoder, tokens = ready
        rows = [
            (len(ids), ids if with_ids else None, hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
             hashlib.sha256(decode(tokens, ids).encode()).hexdigest())
            for ids in encoder.encode(texts)
        ]
        return pd.DataFrame(rows, columns=["n_tokens", "ids", "ids_sha256", "decoded_sha256"])

    added = ["n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]
    return (
        docs.withColumn("__encoded", run(F.col(text)))
        .select(*[F.col(f"`{c}`") for c in without(docs, *added).columns], *[F.col(f"__encoded.{c}") for c in added])
    )


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token count and the digests of its ids and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, path, with_ids=False).drop("text")
