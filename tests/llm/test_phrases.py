"""Phrase mining against plain counting; all texts are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import phrases
from cardwatch.llm.phrase_trie import build_trie, words_in_chunks

SCHEMA = "text string, lang string, RANK int, score string"  # extra columns whose names clash


def pieces_of(text: str | None) -> list[list[str]]:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower)]


def plain_collocations(rows: list[tuple], min_count: int, top: int) -> list[tuple]:
    found, totals, ranked = Counter(), Counter(), defaultdict(list)
    for text, lang in rows:
        for words in pieces_of(text):
            totals[lang or "und"] += len(words)
            found.update((lang or "und", *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in found.items() if len(p) > 2 and a >= min_count}
    inner = {
        (lang, *words[i : i + k]) for (lang, *words), a in frequent.items() for k in range(2, len(words))
        for i in range(len(words) - k + 1) if 100 * a >= 80 * found[(lang, *words[i : i + k])]
    }
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inner:
            parts = [(found[(lang, *words[:k])], found[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(parts))
            ranked[lang].append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in ranked.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    )


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["É", "漢字", "NEW", "york", "$5", "x\x00y"]
    made = [("".join(rnd.choice(words) + rnd.choice([" ", " ", "  ", "\t", ", ", "\n"]) for _ in range(rnd.choice([1, 9, 80]))), lang)
            for lang in ["en", "de", None, "und"] for _ in range(60)]
    made += [("New York city hall", "en")] * 25 + [(None, "en"), ("", None), (" ,. \n", "fr"), ("alone", "fr")]
    return [*made, ("a b a b a b a " * 3000, "long")]


@pytest.mark.parametrize("trie_phrases", [1 << 19, 40])
def test_collocations_equal_plain_counting(spark, texts, trie_phrases):
    docs = spark.createDataFrame([(*t, 1, "x") for t in texts], SCHEMA)
    found = phrases.collocations(docs, min_count=5, per_language=50, trie_phrases=trie_phrases)
    assert sorted(map(tuple, found.collect())) == plain_collocations(texts, 5, 50)


@pytest.mark.parametrize("parts", [4, 16])
def test_the_words_of_a_phrase_are_sent_once_however_many_parts_hold_it(spark, monkeypatch, parts):
    sent, scan = [], phrases._scan

    def watched(docs, emit, schema):
        found = scan(docs, emit, schema)
        if "w1" in schema:
            sent.append(found.count())
        return found

    monkeypatch.setattr(phrases, "_scan", watched)
    rows = [("one two three four five. six seven", "en", i, "x") for i in range(parts * 10)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(parts, "RANK"), min_count=5)
    assert {r.phrase for r in found.collect()} == {"one two three four", "two three four five", "six seven"}
    assert sent == [4 + 3 + 2 + 1]


def test_no_phrase_is_lost_when_rows_move_between_passes(spark):
    anywhere = F.udf(lambda: random.randrange(1 << 30), "int").asNondeterministic()
    rows = [(f"left{i} right{i}. " * 6, "en", 1, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("place", anywhere()).repartition(8, "place")
    found = phrases.collocations(docs, min_count=5)
    assert sorted(map(tuple, found.collect())) == plain_collocations([r[:2] for r in rows], 5, 2000)


def test_texts_are_read_twice_however_many_passes_follow(spark):
    read = spark.sparkContext.accumulator(0)

    def watched(text):
        read.add(1)
        return text

    rows = [("one two three four five. six seven", "en", i, "x") for i in range(40)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("text", F.udf(watched, "string").asNondeterministic()("text"))
    assert phrases.collocations(docs, min_count=5, trie_phrases=3).count() == 3
    assert read.value == 2 * len(rows)


def test_tables_without_frequent_phrases(spark):
    docs = spark.createDataFrame([("one two", "en", 1, "x")], SCHEMA)
    assert phrases.collocations(docs).count() == phrases.collocations(docs.limit(0)).count() == 0


def test_a_trie_counts_overlapping_phrases_across_chunks():
    text = "a b a b a. c a b " * 500
    chunks = [words for _, words in words_in_chunks([("en", text)], chunk_bytes=100)]
    a, b, c = (chunks[0].keys[i] for i in (0, 1, 5))
    listed = np.array([[a, b, 0, 0], [a, b, a, b], [b, a, 0, 0], [c, a, b, a], [c, 0, 0, 0]], np.uint64)
    counts = sum(build_trie(listed).count(words) for words in chunks)
    assert len(chunks) > 20 and counts.tolist() == [1500, 999, 1000 + 499, 499, 500]
