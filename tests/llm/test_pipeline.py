"""The whole corpus pipeline over a small folder of tables; all texts are made up for this test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, N_WORDS string, contaminated string"


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefgh") for _ in range(rnd.randrange(2, 9))) for _ in range(n))


def folder(spark, scratch: str, rows: list[tuple]) -> str:
    docs = [(i, text, "en", "made", len(text or ""), "mine", None) for i, text in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(os.path.join(scratch, "documents.parquet"))
    items = spark.createDataFrame([("q", prose(900, 30)), ("none", None)], "item_id string, text string")
    items.write.parquet(os.path.join(scratch, "benchmark.parquet"))
    return scratch


def test_every_stage_takes_effect_and_keeps_all_columns(spark, scratch):
    good, shared = {i: prose(i, 200) for i in range(5)}, prose(800, 60)
    rows = [*good.items(), (10, None), (11, ""), (12, "too short"), (13, good[0]), (14, good[1] + " one more word")]
    rows += [(15, f"{shared}\n{prose(15, 100)}"), (16, f"{prose(16, 100)}\n{shared}"), (17, f"{prose(17, 60)} {prose(900, 30)}")]
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, folder(spark, scratch, rows)).collect()}
    assert sorted(found) == [0, 1, 2, 3, 4, 15, 16]
    assert found[15]["text"].startswith(shared) and found[16]["text"] == prose(16, 100)
    for row in found.values():
        assert (row["N_WORDS"], row["contaminated"], row["n_chars"]) == ("mine", None, len(row["text"]))
        assert row["n_tokens"] == len(row["ids"]) > 100


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_tables_without_a_good_text(spark, scratch, rows):
    assert corpus_pipeline.run(spark, folder(spark, scratch, rows)).count() == 0
