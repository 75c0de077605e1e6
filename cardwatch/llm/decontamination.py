"""Find benchmark passages in training documents with one Aho-Corasick automaton.

A benchmark passage counts where ``window`` consecutive words of an item occur
in a document; a shorter item counts as a whole.  Words compare with A-Z in
lower case, and everything in ASCII but letters and digits separates words.
Hits are mapped back to character offsets of the original text.

The automaton reads each document once.  It holds the pieces of half a window
into which every item falls: any full window contains one of them whole, and
the words around a match tell whether it lies in a common window.  So it has
about one node per byte of benchmark text, where overlapping windows would
take thirteen.  Pieces that many places share would need too many comparisons;
there the windows around them go into the automaton themselves.

An automaton never covers more than ``max_chars`` characters of benchmark
text: a larger benchmark is scanned part by part, each in a pass of its own.
Null and empty texts have no words and no hits; a benchmark without words
contaminates nothing.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import count

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table, without
from cardwatch.llm.storage import stored

WINDOW_WORDS = 13
MAX_CHARS = 20_000_000
COMPARED_PLACES = 8  # places of one piece that are compared at each match

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_FOLD = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_BETWEEN, _UNKNOWN = 0, 1  # numbers of no benchmark word: between items, and for all other words of a document

_HITS = "n_words long, items array<string>, spans array<struct<first: int, end: int, start_char: int, end_char: int>>"


def folded_words(text: str | None) -> list[bytes]:
    """The words of a text in lower case."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def _spaced(words: Iterable[bytes]) -> bytes:
    """Words with a single space before and after each."""
    return b" %b " % b" ".join(words)


class BenchmarkAutomaton:
    """Finds the windows of benchmark items, given as (item id, text), in other texts."""

    def __init__(self, items: Sequence[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.window, self.half = window, (window + 1) // 2
        self.ids = [item for item, _ in items]
        numbers: defaultdict[bytes, int] = defaultdict(count(_UNKNOWN + 1).__next__)
        gap = np.full(window, _BETWEEN, np.uint32)
        words, starts, sizes = [gap], [window], []
        for _, text in items:
            words += [np.fromiter((numbers[w] for w in folded_words(text)), np.uint32), gap]
            sizes.append(len(words[-2]))
            starts.append(starts[-1] + sizes[-1] + window)
        self.numbers = dict(numbers)
        self.words = np.concatenate(words)
        self.starts = np.array(starts[:-1], np.int64)

        windows, pieces = self._keys(sizes)
        keys = [*windows, *(p for p in pieces if p not in windows)]
        self.lengths = np.array([len(key) // self.words.itemsize for key in keys], np.int64)
        self.items = [np.unique(found) for found in windows.values()]  # of the keys that are windows, which come first
        self.places = np.zeros((len(keys), COMPARED_PLACES), np.int64)  # 0: none
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        names = [b"", b"", *self.numbers]
        for number, key in enumerate(keys):
            # One letter per byte keeps the nodes small in every script.
            self.automaton.add_word(_spaced(names[w] for w in np.frombuffer(key, np.uint32)).decode("latin-1"), number)
            found = pieces.get(key, [])
            self.places[number, : len(found)] = found
        self.automaton.make_automaton()

    def _keys(self, sizes: Sequence[int]) -> tuple[dict[bytes, list[int]], dict[bytes, list[int]]]:
        """Windows with the numbers of their items, and pieces with their places, as far as those are compared."""
        windows, pieces = defaultdict(list), defaultdict(list)
        text = lambda at, n: self.words[at : at + n].tobytes()
        for item, (start, size) in enumerate(zip(self.starts.tolist(), sizes, strict=True)):
            if 0 < size < self.window:
                windows[text(start, size)].append(item)
            elif size:
                for at in range(start, start + size - self.half + 1, self.half):
                    pieces[text(at, self.half)].append(at)
        for piece in [p for p, places in pieces.items() if len(places) > COMPARED_PLACES]:
            for at in pieces.pop(piece):
                item = int(np.searchsorted(self.starts, at, "right")) - 1
                for first in range(at + self.half - self.window, at + 1):
                    if self.words[first : first + self.window].all():
                        windows[text(first, self.window)].append(item)
        return windows, pieces

    def find(self, text: str | None) -> tuple[int, list[str], list[dict]]:
        """Words of the text, matched items, and merged runs of hit words with their character offsets."""
        words = folded_words(text)
        spaced = _spaced(words)
        matches = list(self.automaton.iter(spaced.decode("latin-1"))) if words and len(self.automaton) else []
        if not matches:
            return len(words), [], []
        last, keys = np.array(matches, np.int64).T
        stop = np.searchsorted(np.flatnonzero(np.frombuffer(spaced, np.uint8) == 32), last)
        first = stop - self.lengths[keys]
        full = keys < len(self.items)
        found = [self.items[key] for key in np.unique(keys[full])]

        row, column = np.nonzero(self.places[keys])
        at, place = first[row], self.places[keys[row], column]
        # With unknown words on both sides, where a comparison may look past the ends.
        doc = np.full(len(words) + 2 * self.window, _UNKNOWN, np.uint32)
        doc[self.window : -self.window] = [self.numbers.get(w, _UNKNOWN) for w in words]

        def agreeing(steps: range) -> np.ndarray:
            """How many words in a row agree beside each match."""
            same, total = np.ones(len(at), bool), np.zeros(len(at), np.int64)
            for step in steps:
                same &= doc[at + self.window + step] == self.words[place + step]
                total += same
            return total

        start = at - agreeing(range(-1, self.half - self.window - 1, -1))
        end = at + self.half + agreeing(range(self.half, self.window))
        common = end - start >= self.window
        found.append(np.searchsorted(self.starts, place[common], "right") - 1)
        bounds = np.concatenate((np.stack((first[full], stop[full]), 1), np.stack((start, end), 1)[common]))
        items = sorted({self.ids[i] for i in np.unique(np.concatenate(found)).tolist()})
        return len(words), items, _spans(text, np.unique(bounds, axis=0).tolist())


def _spans(text: str, bounds: list[list[int]]) -> list[dict]:
    """Sorted word ranges, merged where they touch, with their character offsets in the text."""
    runs: list[list[int]] = []
    for first, end in bounds:
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([first, end])
    places = [m.span() for m in WORD.finditer(text)] if runs else []
    return [{"first": a, "end": b, "start_char": places[a][0], "end_char": places[b - 1][1]} for a, b in runs]


def _scanner(items: list[tuple[str, str | None]], window: int):
    """A column function that scans texts; each task builds the automaton once."""
    built: list[BenchmarkAutomaton] = []

    @F.pandas_udf(_HITS)
    def scan(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(BenchmarkAutomaton(items, window))
        return pd.DataFrame([built[0].find(t) for t in texts], columns=["n_words", "items", "spans"])

    return scan


def _merged(spans: Column) -> Column:
    """Number of words covered by runs that may overlap."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(acc["end"], s["first"]))).alias("total"),
        ),
        lambda acc: acc["total"].cast("long"),
    )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    max_chars: int = MAX_CHARS,
) -> DataFrame:
    """``docs`` with n_words, n_hit, items, spans and contaminated.

    A document is contaminated when benchmark windows cover at least a
    twentieth of its words.
    """
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(item_text).alias("item_text")
    )
    size = items.agg(F.sum(F.length("item_text"))).first()[0] or 0
    parts = 1 + size // max_chars
    result = without(docs, "n_words", "n_hit", "items", "spans", "contaminated")
    names = []
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item", "item_text"), F.lit(parts)) == part)
        scan = _scanner([tuple(r) for r in mine.toLocalIterator()], window)
        names.append(f"__hits_{part}")
        # Stored between parts, so that a Python worker never holds two automata.
        result = (stored(result, "benchmark_hits") if part else result).withColumn(names[-1], scan(F.col(text)))
    spans = F.flatten(F.array(*[F.col(f"{n}.spans") for n in names]))
    return (
        result.withColumn("n_words", F.col(f"{names[0]}.n_words"))
        .withColumn("items", F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in names])))))
        .withColumn("spans", spans)
        .withColumn("n_hit", _merged(F.col("spans")))
        .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
        .drop(*names)
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's benchmark hits and whether they make it contaminated."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return marked.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )
