"""Score texts for toxicity by fuzzy lexicon matches and the words around them.

A lexicon of words and word stems is learned from labelled texts and stored as
a trie.  Levenshtein automata of distance one are intersected with it once,
which gives a single deterministic automaton that accepts every listed word
and its misspellings.  It reads the distinct words of a batch side by side.

Each match is judged in its context window: a match inside a pair of quotation
marks, or beside a word that tells quotation from abuse, counts as quotation.
Those words are learned too, from matches in texts that are labelled clean, so
they come in the languages of the labels.  A logistic regression over the match
counts turns them into a score between 0 and 1.

Null and empty texts have no matches and get the score of a text without any.
"""

from __future__ import annotations

import itertools
import math
import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table, without
from cardwatch.llm.storage import stored

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 6
# Text between quotation marks that belong together, on one line.
QUOTED = re.compile(r'"[^"\n]*"|“[^“”\n]*”|„[^„“”\n]*[“”]|«[^«»\n]*»|»[^«»\n]*«')
TRAINING_TEXTS = 20_000
BATCH = 500  # texts whose distinct words the automaton reads together
FUZZY_FROM = 5  # shorter words match exactly: too many other words lie one edit away
STEM_LENGTHS = range(4, 9)
FEATURES = ("exact", "misspelled", "quoted")


@dataclass(frozen=True)
class Term:
    """A listed word, or a stem that any ending may follow."""

    text: str
    stem: bool = False


class LexiconAutomaton:
    """Levenshtein automata of all terms, intersected with the trie of the terms.

    A state is a set of (trie node, edits so far, letters of the word already
    spent on a swap or insertion).  ``table[state, letter]`` is the next state,
    0 the dead one; ``accepts`` holds the fewest edits (0 or 1) of a word that
    ends there, or 2; ``absorbs`` marks states where a stem has matched.
    """

    def __init__(self, terms: Sequence[Term]):
        children: list[dict[str, int]] = [{}]
        ends, stems, fuzzy = set(), set(), set()
        for term in terms:
            node, path = 0, [0]
            for letter in term.text:
                node = children[node].setdefault(letter, len(children))
                if node == len(children):
                    children.append({})
                path.append(node)
            (stems if term.stem else ends).add(node)
            if not term.stem and len(term.text) >= FUZZY_FROM:
                fuzzy.update(path)
        letters = sorted({c for t in terms for c in t.text})
        self.letters = {c: i + 1 for i, c in enumerate(letters)}

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With letters of the term left out of the word."""
            skipped = {(n, 1) for node, edits in states if not edits for n in children[node].values() if n in fuzzy}
            return frozenset(states | skipped)

        def step(states: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
            after = set()
            for node, edits in states:
                if letter in children[node]:
                    after.add((children[node][letter], edits))
                if not edits and node in fuzzy:
                    after.add((node, 1))  # a letter too many
                    after.update((n, 1) for n in children[node].values() if n in fuzzy)  # a wrong letter
            return closed(after)

        start = closed({(0, 0)})
        numbers: dict[frozenset, int] = {frozenset(): 0, start: 1}
        order, rows = [frozenset(), start], []
        for state in order:  # grows while it is read
            row = []
            for letter in (None, *letters):
                to = step(state, letter) if state else state
                if to not in numbers:
                    numbers[to] = len(numbers)
                    order.append(to)
                row.append(numbers[to])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.accepts = np.array(
            [min([2, *(e for n, e in s if n in ends and (not e or n in fuzzy))]) for s in order], np.int8
        )
        self.absorbs = np.array([any(n in stems and not e for n, e in s) for s in order])

    def match(self, words: Sequence[str]) -> np.ndarray:
        """Edits between each word and the lexicon: 0, 1, or 2 for no match."""
        edits = np.full(len(words), 2, np.int8)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet = np.zeros(max([0, *map(ord, self.letters)]) + 2, np.int32)
        for letter, number in self.letters.items():
            alphabet[ord(letter)] = number
        letters = alphabet[np.minimum(codes, len(alphabet) - 1)]
        at = np.cumsum(sizes) - sizes
        alive = np.flatnonzero(sizes)
        state = np.ones(len(alive), np.int32)
        for place in itertools.count():
            if not len(alive):
                return edits
            state = self.table[state, letters[at[alive] + place]]
            edits[alive[self.absorbs[state]]] = 0
            last = sizes[alive] == place + 1
            edits[alive[last]] = np.minimum(edits[alive[last]], self.accepts[state[last]])
            go = (state > 0) & ~last & ~self.absorbs[state]
            alive, state = alive[go], state[go]


@dataclass(frozen=True)
class Match:
    """A listed word in a text: its edits, whether quotation marks enclose it, and the words around it."""

    edits: int
    in_quotes: bool
    around: frozenset[str]


def find_matches(automaton: LexiconAutomaton, texts: Sequence[str | None]) -> Iterator[list[Match]]:
    """The matches of each text."""
    number: defaultdict[str, int] = defaultdict(itertools.count().__next__)
    found = [[number[w] for w in WORD.findall((text or "").lower())] for text in texts]
    edits = automaton.match(list(number))
    for text, words in zip(texts, found, strict=True):
        matches = []
        if words and (edits[words] < 2).any():
            low = text.lower()
            places = list(WORD.finditer(low))
            quoted = [m.span() for m in QUOTED.finditer(low)]
            for i in np.flatnonzero(edits[words] < 2).tolist():
                last = bisect(quoted, places[i].span()) - 1  # the last quotation that begins before the match
                around = places[max(0, i - WINDOW) : i] + places[i + 1 : i + 1 + WINDOW]
                matches.append(Match(
                    int(edits[words[i]]), last >= 0 and places[i].end() <= quoted[last][1],
                    frozenset(m.group() for m in around),
                ))
        yield matches


def match_counts(text: str, terms: Sequence[Term], quoting: frozenset[str] = frozenset()) -> Column:
    """Struct of the match counts named in ``FEATURES``; ``quoting`` words beside a match mark a quotation."""
    built: list[LexiconAutomaton] = []

    @F.pandas_udf(", ".join(f"{name} int" for name in FEATURES))
    def count(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(LexiconAutomaton(terms))
        rows = np.zeros((len(texts), len(FEATURES)), np.int32)
        for at in range(0, len(texts), BATCH):
            for row, matches in enumerate(find_matches(built[0], texts.iloc[at : at + BATCH].tolist()), at):
                for m in matches:
                    rows[row, 2 if m.in_quotes or m.around & quoting else m.edits] += 1
        return pd.DataFrame(rows, columns=list(FEATURES))

    return count(F.col(text))


def texts_with(labelled: DataFrame, text: str, label: str, terms_of: Callable[[list[str]], Iterator[set[str]]]) -> DataFrame:
    """(term, toxic, clean): how many texts of either label hold each term that ``terms_of`` finds in them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH):
                part = batch.slice(at, BATCH)
                texts = [value or "" for value in part.column(0).to_pylist()]
                for found, toxic in zip(terms_of(texts), part.column(1).to_pylist(), strict=True):
                    seen[toxic].update(found)
        terms = list(seen[0] | seen[1])
        columns = [pa.array(terms, pa.string()), *[pa.array([seen[of][t] for t in terms], pa.int64()) for of in (1, 0)]]
        yield pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

    counts = labelled.select(text, label).mapInArrow(count, "term string, toxic long, clean long")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def telling(counts: DataFrame, of: str, other: str, share: float) -> dict[str, int]:
    """Terms that almost only texts ``of`` one label hold, with their number of texts.

    ``share`` is that label's share of all texts: so many in a row are no chance.
    """
    least = math.ceil(math.log(1e6) / -math.log(share))
    rows = counts.where((F.col(of) >= least) & (F.col(of) >= 20 * F.col(other))).collect()
    return {r["term"]: r[of] for r in rows}


def learn_terms(labelled: DataFrame, text: str, label: str) -> list[Term]:
    """Words and stems that almost only toxic texts hold, beyond what chance explains."""

    def words_and_stems(texts: list[str]) -> Iterator[set[str]]:
        for value in texts:
            words = set(WORD.findall(value.lower()))
            yield {w[:n] for w in words for n in STEM_LENGTHS if len(w) > n} | {f"{w}." for w in words if len(w) > 2}

    n, toxic = labelled.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not toxic or toxic == n:
        return []
    return _most_specific(telling(texts_with(labelled, text, label, words_and_stems), "toxic", "clean", toxic / n))


def learn_quoting_words(labelled: DataFrame, text: str, label: str, terms: Sequence[Term]) -> frozenset[str]:
    """Words that stand beside listed words almost only in clean texts, such as verbs of reporting."""

    built: list[LexiconAutomaton] = []

    def around_matches(texts: list[str]) -> Iterator[set[str]]:
        if not built:
            built.append(LexiconAutomaton(terms))
        for matches in find_matches(built[0], texts):
            yield {"", *itertools.chain.from_iterable(m.around for m in matches)} if matches else set()

    counts = stored(texts_with(labelled, text, label, around_matches), "words_around_matches")
    matched = counts.where("term = ''").first()  # every text with a match counts here
    if not matched or not matched["toxic"] or not matched["clean"]:
        return frozenset()
    share = matched["clean"] / (matched["clean"] + matched["toxic"])
    return frozenset(telling(counts.where("term <> ''"), "clean", "toxic", share))


def _most_specific(support: dict[str, int]) -> list[Term]:
    """For each telling stem, its longest form that still covers nearly all of its texts."""
    chosen: list[str] = []
    for term in sorted(support, key=lambda t: (len(t.rstrip(".")), t)):
        if any(term.startswith(c) for c in chosen if not c.endswith(".")):
            continue
        longer = [t for t in support if t.startswith(term) and support[t] >= 0.95 * support[term]]
        chosen.append(max(longer, key=lambda t: (len(t), t)))
    return sorted({Term(t.rstrip("."), not t.endswith(".")) for t in chosen}, key=lambda t: t.text)


def score_toxicity(
    docs: DataFrame, labelled: DataFrame, text: str = "text", label: str = "toxic"
) -> DataFrame:
    """``docs`` with match counts, ``score`` and ``predicted``, learned from ``labelled`` (text and 0/1 label).

    ``labelled`` is read several times and its match counts go through one
    regression, so pass a bounded number of rows.
    """
    labelled = labelled.where(F.col(label).isNotNull()).select(text, F.col(label).cast("int").alias(label))
    terms = learn_terms(labelled, text, label)
    quoting = learn_quoting_words(labelled, text, label, terms) if terms else frozenset()
    docs = without(docs, *FEATURES, "score", "predicted")
    names = docs.columns
    counted = docs.withColumn("__m", match_counts(text, terms, quoting)).select(*[F.col(f"`{c}`") for c in names], "__m.*")
    signals = [F.log1p(F.col(f)) for f in FEATURES]
    if terms:
        training = labelled.withColumn("__m", match_counts(text, terms, quoting)).select(label, "__m.*")
        vectors = training.select(F.col(label).alias("label"), array_to_vector(F.array(*signals)).alias("features"))
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(vectors)
        weights, bias = model.coefficients.toArray().tolist(), float(model.intercept)
    else:
        weights, bias = [0.0] * len(FEATURES), -5.0
    total = sum((w * s for w, s in zip(weights, signals, strict=True)), F.lit(bias))
    scored = counted.withColumn("score", 1 / (1 + F.exp(-total)))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all documents, kept out of learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str, training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """Every document's toxicity score; the held-out fifth never takes part in learning.

    It learns from at most ``training_texts`` labelled texts, chosen by a hash of their ids.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out() & F.col("toxic").isNotNull())
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_texts).select("doc_id", "toxic")
    labelled = stored(docs.join(F.broadcast(sample), "doc_id").select("text", "toxic"), "labelled_texts")
    scored = score_toxicity(docs, labelled)
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", *FEATURES)
