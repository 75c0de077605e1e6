"""Document fingerprints that can be subtracted: invertible Bloom lookup sketches of paragraphs.

A text's paragraphs (lines, and the sentences inside them) are hashed, and every
digest is added to one cell in each of three tables.  Subtracting the cells of
another version cancels all that both share.  What is left is peeled: a cell
with a single digest gives it away, taking it out of its other cells lays bare
the next, and so on until the digests that only one version holds are known.  A
sketch that does not peel down to nothing was too small and is built anew at
twice the size.

Only Spark's own functions are used.  A text counts as the set of its distinct
paragraphs, so their order and repetition change nothing.  A null text equals an
empty one; both have no paragraphs, and two texts without any are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

TABLES = 3
PRINTED_CELLS = 4  # cells a table in a printed fingerprint
CELLS_PER_DIGEST = 2.5
SPARE_CELLS = 36
PEELING_STEPS = 9

_PARAGRAPH_END = r"(?<=[.!?])\s+|\n+"
_CELL = ("place", "n", "digest", "proof", "found")


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), _PARAGRAPH_END), "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _place(digest: Column, table: int, size: Column) -> Column:
    """The digest's cell in one of the tables, which follow each other."""
    return F.pmod(F.xxhash64(digest, F.lit(table)), size) + size * table


def _proof(digest: Column) -> Column:
    """A second hash: a cell's sums belong to one digest only if both agree."""
    return F.xxhash64(digest, F.lit("proof"))


def fingerprint(digests: Column) -> Column:
    """The smallest sketch of a text as hex: per cell the digests' exclusive or, then their number."""
    def cell(number: int) -> Column:
        inside = F.filter(digests, lambda d: _place(d, number // PRINTED_CELLS, F.lit(PRINTED_CELLS)) == number)
        return F.aggregate(inside, F.lit(0).cast("long"), lambda held, d: held.bitwiseXOR(d))

    cells = [cell(number) for number in range(TABLES * PRINTED_CELLS)]
    return F.lower(F.concat(*[F.lpad(F.hex(c), 16, "0") for c in cells], F.lpad(F.hex(F.size(digests)), 8, "0")))


def _cells_of(digest: Column, n: Column, size: Column) -> list[Column]:
    """What one digest adds to its cell in each table."""
    nothing = F.lit(None).cast("long")
    return [
        F.struct(*[c.alias(name) for c, name in zip((_place(digest, t, size), n, digest, _proof(digest), nothing), _CELL, strict=True)])
        for t in range(TABLES)
    ]


def _summed(cells: DataFrame, by: list[str]) -> DataFrame:
    """Cells added up; those in which everything cancelled are gone."""
    sums = cells.groupBy(*by, "place", "found").agg(
        F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("proof").alias("proof")
    )
    return sums.where("n <> 0 or digest <> 0 or proof <> 0")


def subtract_and_peel(rows: DataFrame, key: str, own: str, others: list[str], growth: int = 1) -> DataFrame:
    """What tells the digests in ``own`` from those in each of ``others``: (key, other, n, found).

    ``found`` is a digest with ``n`` = 1 if only ``own`` holds it and -1 if only
    the other does.  Rows without it are cells that did not peel.
    """
    versions = F.array(*[
        F.struct(
            F.lit(name).alias("other"),
            (F.ceil((F.size(own) + F.size(name)) * (CELLS_PER_DIGEST * growth / TABLES)) + SPARE_CELLS // TABLES).alias("size"),
            F.concat(
                F.transform(own, lambda d: F.struct(d.alias("digest"), F.lit(1).cast("long").alias("n"))),
                F.transform(name, lambda d: F.struct(d.alias("digest"), F.lit(-1).cast("long").alias("n"))),
            ).alias("digests"),
        )
        for name in others
    ])
    by = [key, "other", "size"]
    signed = rows.select(key, F.inline(versions)).select(*by, F.inline("digests"))
    cells = signed.select(*by, F.inline(F.array(*_cells_of(F.col("digest"), F.col("n"), F.col("size")))))
    for step in range(PEELING_STEPS + 1):
        left = _summed(cells, by)
        if step == PEELING_STEPS:
            return left.select(key, "other", "n", "found")
        # Within one table a digest has one cell, so none is taken out twice.
        in_table = F.floor(F.col("place") / F.col("size")) == step % TABLES
        single = F.col("found").isNull() & in_table & (F.abs("n") == 1) & (F.col("proof") == _proof(F.col("digest")))
        itself = F.struct(*[F.col(c) for c in _CELL])
        no_sum = F.lit(0).cast("long")
        known = F.struct(*[c.alias(n) for c, n in zip((F.lit(-1).cast("long"), F.col("n"), no_sum, no_sum, F.col("digest")), _CELL, strict=True)])
        taken = F.array(itself, known, *_cells_of(F.col("digest"), -F.col("n"), F.col("size")))
        cells = left.select(*by, F.inline(F.when(single, taken).otherwise(F.array(itself))))


def compare_versions(rows: DataFrame, key: str, own: str, others: list[str]) -> DataFrame:
    """``rows`` with ``like_<other>`` for each other version: the share of all paragraphs that both hold, 0 to 1.

    ``own`` and ``others`` name columns of paragraph digests, which are dropped;
    ``key`` tells the rows apart.  Every pair is compared to the end: those whose
    sketch was too small come again with a larger one.
    """
    kept = [c for c in rows.columns if c not in (own, *others)]
    done, waiting, growth = None, rows, 1
    while True:
        peeled = subtract_and_peel(waiting, key, own, others, growth)
        counts = [
            F.count_if((F.col("other") == name) & F.col("found").isNotNull()).alias(f"__differ_{name}") for name in others
        ]
        summary = peeled.groupBy(key).agg(F.count_if(F.col("found").isNull()).alias("__stuck"), *counts)
        compared = waiting.join(summary, key, "left")
        failed = F.coalesce(F.col("__stuck"), F.lit(0)) > 0
        likeness = []
        for name in others:
            differ = F.coalesce(F.col(f"__differ_{name}"), F.lit(0))
            total = F.size(own) + F.size(name)
            likeness.append(F.when(total == 0, 1.0).otherwise((total - differ) / (total + differ)).alias(f"like_{name}"))
        # Digests are only written down where they are needed again.
        again = [F.when(failed, F.col(c)).alias(c) for c in (own, *others)]
        compared = stored(compared.select(*kept, *likeness, *again, failed.alias("__failed")), "compared_versions")
        finished = compared.where("not __failed").select(*kept, *[f"like_{name}" for name in others])
        done = finished if done is None else done.union(finished)
        waiting = compared.where("__failed").select(*rows.columns)
        if waiting.isEmpty():
            return done
        growth *= 2
