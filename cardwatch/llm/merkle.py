"""A Merkle manifest: one digest vouches for a whole dataset, a short proof for each row.

Rows become leaf digests.  Inside each group they stand in order, and every
three neighbours hash to a parent until one digest, the group's subroot, is
left; the subroots hash to the root of the dataset in the same way.

The nodes are stored by their content: a record leads from a digest to its
children, four levels at a time.  A proof descends from the root.  The digits of
the leaf's rank in base three pick a child on every level, the others are
collected, and the collected segments are reversed into the order in which a
reader hashes his way back up.  Leaves below one node share its way down, so a
join never meets more than 81 rows of one key.

A null value hashes like none other.  Null groups form one group, which comes
first.  Rows that repeat as a whole have equal leaves at neighbouring places.
A lone leaf is its group's subroot, and a lone subroot the root.  An empty
table has no root and no proofs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.columns import without
from cardwatch.llm.ordering import ranked
from cardwatch.llm.storage import stored

ARITY = 3
RECORD_LEVELS = 4
_SPAN = ARITY**RECORD_LEVELS
_POWERS = [ARITY**i for i in range(40)]  # all below 2^63
_OWN_COLUMNS = ("rank", "group_size", "height", "levels", "node", "at", "path", "subroot", "root", "proof")
_STEPS = "array<array<struct<before: string, after: string>>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) over the values as text, each behind its length in bytes; ``-`` stands for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Manifest:
    """``leaves`` (the rows, with their place), the ``groups`` and their proofs, and the records of each depth."""

    group: str
    leaves: DataFrame
    groups: DataFrame
    records: tuple[DataFrame, ...]


def _power(exponent: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, _POWERS[: RECORD_LEVELS + 1])), exponent + 1)


def _parents(nodes: Column) -> Column:
    """The digests one level up: every three neighbours, the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / ARITY).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), ""), 256))


def _grow(leaves: DataFrame, tree: str) -> tuple[DataFrame, tuple[DataFrame, ...]]:
    """The root of every tree over (tree, rank, group_size, digest), and the records of each depth from the leaves up."""
    height = F.size(F.filter(F.array(*map(F.lit, _POWERS)), lambda p: p < F.col("group_size")))
    nodes = leaves.select(tree, "rank", "digest", height.alias("height"))
    roots, records = nodes.where("height = 0"), []
    while not nodes.where("height > 0").isEmpty():
        run = F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest")
        blocks = nodes.where("height > 0").groupBy(tree, "height", F.expr(f"rank div {_SPAN}").alias("rank")).agg(run.alias("run"))
        levels = F.aggregate(
            F.sequence(F.lit(1), F.least("height", F.lit(RECORD_LEVELS))),
            F.array("run"),
            lambda built, _: F.concat(built, F.array(_parents(F.element_at(built, -1)))),
        )
        built = blocks.withColumn("levels", levels).select(
            tree, "rank", F.greatest(F.col("height") - RECORD_LEVELS, F.lit(0)).alias("height"),
            F.element_at("levels", -1)[0].alias("digest"), "levels",
        )
        built = stored(built, "manifest_records")
        records.append(built.select("digest", "levels").dropDuplicates(["digest"]))
        nodes = built.select(tree, "rank", "digest", "height")
        roots = roots.union(nodes.where("height = 0"))
    return roots.select(tree, "digest"), tuple(records)


def _collected(levels: Column, place: Column) -> Column:
    """What stands before and after the chosen node in its run, from ``place`` up to the record's own digest."""

    def step(level: Column) -> Column:
        nodes, chosen = F.element_at(levels, level + 1), F.floor(place / _power(level)).cast("int")
        first = chosen - chosen % ARITY
        return F.struct(
            F.array_join(F.slice(nodes, first + 1, chosen - first), "").alias("before"),
            F.array_join(F.slice(nodes, chosen + 2, first + ARITY - 1 - chosen), "").alias("after"),
        )

    return F.transform(F.sequence(F.lit(0), F.size(levels) - 2), step)


def _descend(start: DataFrame, tree: str, records: tuple[DataFrame, ...], wanted: DataFrame) -> DataFrame:
    """``wanted`` leaves (tree, rank) with the ``path`` to them and the other columns of ``start``.

    ``start`` has one row per tree: its root as ``node`` and the ``path`` so far.
    """
    carried = [c for c in start.columns if c not in (tree, "node", "path")]
    now = start.withColumn("at", F.lit(0).cast("long"))
    for depth in reversed(range(len(records))):
        known = now.join(records[depth], F.col("node") == F.col("digest"), "left").drop("digest")
        known = known.withColumnsRenamed({tree: "__tree", "at": "__above"})
        below = wanted if depth == 0 else wanted.select(tree, F.expr(f"rank div {_SPAN**depth}").alias("rank")).distinct()
        same = F.col(tree).eqNullSafe(F.col("__tree")) & (F.expr(f"rank div {_SPAN}") == F.col("__above"))
        place = (F.col("rank") % _SPAN).cast("int")
        # A tree that is not this deep has no record here and stays where it is.
        moved = below.join(known, same).withColumns({
            "node": F.when(F.col("levels").isNull(), F.col("node")).otherwise(F.get(F.col("levels")[0], place)),
            "path": F.when(F.col("levels").isNull(), F.col("path")).otherwise(
                F.concat("path", F.array(_collected(F.col("levels"), place)))
            ),
        })
        now = moved.select(*below.columns, "node", "path", *carried)
        if depth == 0:
            return now
        now = now.withColumnRenamed("rank", "at")
    return wanted.join(start.withColumnRenamed(tree, "__tree"), F.col(tree).eqNullSafe(F.col("__tree"))).drop("__tree")


def build_manifest(rows: DataFrame, group: str, order: list[str], digest: str = "digest") -> Manifest:
    """The manifest of ``rows``, which carry their own ``digest`` (see ``row_digest``).

    The other columns of ``rows`` stay with the leaves, so pass small ones;
    those named like a column that this module adds give way to it.
    """
    named = without(rows, *_OWN_COLUMNS).withColumnRenamed(digest, "digest")
    leaves = ranked(named, [*order, "digest"], group, "manifest_leaves")
    subroots, records = _grow(leaves, group)
    tops = ranked(subroots.withColumn("dataset", F.lit(0)), [group], name="manifest_groups")
    root, top_records = _grow(tops, "dataset")
    start = root.select("dataset", F.col("digest").alias("node"), F.col("digest").alias("root"), F.array().cast(_STEPS).alias("path"))
    groups = _descend(start, "dataset", top_records, tops).select(group, F.col("digest").alias("subroot"), "root", "path")
    return Manifest(group, leaves, stored(groups, "manifest_roots"), records)


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """The ``wanted`` leaves (all by default) with ``subroot``, ``root`` and their proof.

    ``wanted`` are rows of ``manifest.leaves``.  ``proof`` lists per level, from
    the leaf up, the digests ``before`` and ``after`` the row's own one.
    """
    wanted = manifest.leaves if wanted is None else wanted
    start = manifest.groups.withColumn("node", F.col("subroot"))
    found = _descend(start, manifest.group, manifest.records, wanted)
    return found.withColumn("proof", F.flatten(F.reverse("path"))).drop("path", "node", "rank", "group_size")


def fold(digest: Column, proof: Column) -> Column:
    """The root that a row with this digest leads to; another root than the dataset's shows a changed row."""
    return F.aggregate(proof, digest, lambda now, s: F.sha2(F.concat(s["before"], now, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for a whole proof: its collected digests hashed in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)
