"""The Merkle manifest against a plain recursive one; all rows are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cardwatch.llm import merkle
from cardwatch.llm.ordering import ranked

SCHEMA = "k long, grp string, body string, ROOT string, levels int"  # the last two clash with added columns


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encoded(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and, per node, what stands before and after it on each level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[i : i + 3] for i in range(0, len(nodes), 3)]
    root, above = plain_tree([sha("".join(run)) for run in runs])
    return root, [
        [("".join(run[:i]), "".join(run[i + 1 :])), *above[r]] for r, run in enumerate(runs) for i in range(len(run))
    ]


@pytest.fixture(scope="module")
def rows(spark):
    made = [(i, "big", f"text {i}\n" * (i % 4), "x", 1) for i in range(300)]
    made += [(i, None, None, None, None) for i in range(4)] + [(None, "", "é漢", None, 2), (5, "lone", "", None, 3)]
    made += [(7, "same", "again", None, None)] * 5
    return spark.createDataFrame(made, SCHEMA).repartition(7)


def with_digest(df):
    return df.withColumn("digest", merkle.row_digest(F.col("k"), F.col("grp"), F.col("body")))


def test_proofs_equal_those_of_a_plain_tree(rows):
    groups: dict = {}
    for r in rows.collect():
        groups.setdefault(r["grp"], []).append((r["k"], sha("".join(map(encoded, (r["k"], r["grp"], r["body"]))))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    for leaves in groups.values():
        leaves.sort(key=lambda leaf: (leaf[0] is not None, leaf[0] or 0, leaf[1]))
    trees = {g: plain_tree([digest for _, digest in groups[g]]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    expected = sorted(
        (digest, trees[g][0], root, path + top)
        for g, top in zip(order, tops) for (_, digest), path in zip(groups[g], trees[g][1])
    )
    found = merkle.prove(merkle.build_manifest(with_digest(rows), "grp", ["k"])).collect()
    assert sorted((r["digest"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in found) == expected


def test_only_rows_as_they_were_lead_to_the_root(rows):
    manifest = merkle.build_manifest(with_digest(rows), "grp", ["k"])
    some = merkle.prove(manifest, manifest.leaves.where("k % 50 = 7"))
    changed = merkle.row_digest(F.col("k"), F.col("grp"), F.concat("body", F.lit("!")))
    checked = some.select(
        (merkle.fold(F.col("digest"), F.col("proof")) == F.col("root")).alias("kept"),
        (merkle.fold(changed, F.col("proof")) == F.col("root")).alias("changed"),
    ).collect()
    assert len(checked) == 6 + 5 and all(r["kept"] and not r["changed"] for r in checked)


def test_an_empty_table_has_no_proofs(rows):
    assert merkle.prove(merkle.build_manifest(with_digest(rows.limit(0)), "grp", ["k"])).count() == 0


def test_ranks_are_gapless_in_every_group(rows):
    found = ranked(rows.select("k", "grp"), ["k"], "grp").collect()
    for group in {r["grp"] for r in found}:
        own = sorted((r["rank"], r["k"]) for r in found if r["grp"] == group)
        assert [rank for rank, _ in own] == list(range(len(own))) and {r["group_size"] for r in found if r["grp"] == group} == {len(own)}
        keys = [k for _, k in own]
        assert keys == sorted(keys, key=lambda k: (k is not None, k or 0))
