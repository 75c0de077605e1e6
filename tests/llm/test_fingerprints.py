"""Document fingerprints against plain sets of paragraphs; all texts are made up for these tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import fingerprints

COLUMNS = "k long, before string, after string, other string, N int, found string"  # the last three clash with inner names


def sentences(rnd: random.Random, n: int) -> str:
    return "".join(f"Sentence {rnd.randrange(10**6)}{rnd.choice(['. ', chr(10), '! '])}" for _ in range(n))


@pytest.fixture(scope="module")
def versions(spark):
    rnd = random.Random(3)
    made = [(None, None), (None, ""), ("", "Only one."), ("Same.\nSame. Same!", "Same! Same."), ("no end " * 3000, "no end " * 3000)]
    for n in (1, 3, 10, 40, 3000):
        text = sentences(rnd, n)
        made += [(text, text), (text, text + "One more."), (text, sentences(rnd, n)), (text, text[: len(text) // 2] + sentences(rnd, n // 2))]
    rows = spark.createDataFrame([(i, a, b, "x", 1, None) for i, (a, b) in enumerate(made)], COLUMNS)
    return rows.withColumns({c: fingerprints.paragraph_digests(F.col(c)) for c in ("before", "after")}).cache()


def likeness(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a | b else 1.0


@pytest.mark.parametrize("cells_per_digest", [2.5, 0.4])  # the second is too small, so larger sketches follow
def test_likeness_equals_that_of_the_paragraph_sets(versions, monkeypatch, cells_per_digest):
    monkeypatch.setattr(fingerprints, "CELLS_PER_DIGEST", cells_per_digest)
    expected = {r["k"]: pytest.approx(likeness(set(r["before"]), set(r["after"]))) for r in versions.collect()}
    found = fingerprints.compare_versions(versions, "k", "before", ["after"])
    assert found.columns == ["k", "other", "N", "found", "like_after"]
    assert {r["k"]: r["like_after"] for r in found.collect()} == expected


def test_peeling_gives_back_the_differing_digests(versions):
    few = versions.where("size(before) <= 50")
    expected = {
        (r["k"], d, 1 if d in r["before"] else -1) for r in few.collect() for d in set(r["before"]) ^ set(r["after"])
    }
    found = fingerprints.subtract_and_peel(few, "k", "before", ["after"], growth=4).collect()
    assert {(r["k"], r["found"], r["n"]) for r in found} == expected and len(found) == len(expected)


def test_equal_texts_have_equal_fingerprints(versions):
    rows = versions.select(
        "before", "after", fingerprints.fingerprint(F.col("before")).alias("a"), fingerprints.fingerprint(F.col("after")).alias("b")
    ).collect()
    assert all((r["a"] == r["b"]) == (set(r["before"]) == set(r["after"])) and len(r["a"]) == 200 for r in rows)


def test_an_empty_table_stays_empty(versions):
    assert fingerprints.compare_versions(versions.limit(0), "k", "before", ["after"]).count() == 0
