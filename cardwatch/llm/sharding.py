"""Balanced shards from a consistent-hash ring with bounded loads.

Every shard owns many virtual nodes on a ring.  A row's key hashes to a point
and belongs to the next virtual node clockwise; when that shard is full, the
row goes on clockwise to the next shard with room.  A full ring therefore
never holds more than its bound, and a changed shard count moves few rows.

The walk runs over counts, not rows: the ring is cut into ``RING_CELLS`` equal
cells, Spark counts the rows of each cell, and the driver places those counts
(at most one number per cell, whatever the size of the table).  Rows then find
their place by their rank inside their cell, all with Spark's own functions.

Rows without a key are spread by their other columns.  Rows that share a key
stay in one cell, and overflow like any others.  An empty table stays empty.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table, without

RING_BITS = 16
RING_CELLS = 1 << RING_BITS

_PLAN_SCHEMA = "__cell int, __runs array<struct<first: long, shard: int, slot: long>>"


def _virtual_nodes(shards: int, each: int) -> list[tuple[int, int]]:
    """(cell, shard) of every virtual node, clockwise."""
    points = []
    for shard in range(shards):
        for node in range(each):
            digest = hashlib.blake2b(f"{shard}/{node}".encode(), digest_size=8).digest()
            points.append((int.from_bytes(digest, "big"), shard))
    return [(point >> (64 - RING_BITS), shard) for point, shard in sorted(points)]


def capacities(rows: int, shards: int, load_factor: float) -> list[int]:
    """Most rows per shard; a factor of 1 leaves no slack, so counts differ by one at most."""
    if load_factor <= 1:
        return [rows // shards + (shard < rows % shards) for shard in range(shards)]
    return [math.ceil(load_factor * rows / shards)] * shards


def place_counts(
    counts: dict[int, int], shards: int, load_factor: float = 1.0, virtual_nodes: int = 64
) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Walk the ring: per cell, runs of (first rank, shard, first slot in the shard)."""
    nodes = _virtual_nodes(shards, virtual_nodes)
    cells = [cell for cell, _ in nodes]
    room = capacities(sum(counts.values()), shards, load_factor)
    used = [0] * shards
    runs: dict[int, list[tuple[int, int, int]]] = {cell: [] for cell in counts}
    onward = list(range(len(nodes)))  # for a node whose shard is full, a later node to look at

    def place(cell: int, rank: int, node: int) -> int:
        shard = nodes[node][1]
        taken = min(counts[cell] - rank, room[shard] - used[shard])
        if taken:
            runs[cell].append((rank, shard, used[shard]))
            used[shard] += taken
        return rank + taken

    def with_room(node: int) -> int:
        passed = []
        while used[nodes[node][1]] >= room[nodes[node][1]]:
            passed.append(node)
            node = onward[node] if onward[node] != node else (node + 1) % len(nodes)
        for full in passed:
            onward[full] = node
        return node

    # Every shard first takes the rows whose own stretch of the ring it owns.
    home = {cell: bisect_left(cells, cell) % len(nodes) for cell in counts}
    placed = {cell: place(cell, 0, home[cell]) for cell in sorted(counts)}
    for cell in sorted(counts):
        while placed[cell] < counts[cell]:
            placed[cell] = place(cell, placed[cell], with_room(home[cell]))
    return sorted(runs.items())


def assign_shards(
    rows: DataFrame, key: str, shards: int, load_factor: float = 1.0, virtual_nodes: int = 64
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, its gapless place inside the shard.

    The columns of ``rows`` are shuffled once to rank them, so pass the key
    and small columns and join the wide ones later.
    """
    rows = without(rows, "shard", "slot")
    others = [F.col(f"`{c}`") for c in rows.columns]
    point: Column = F.when(F.col(key).isNull(), F.xxhash64(*others)).otherwise(F.xxhash64(F.col(key)))
    on_ring = rows.withColumn("__point", point).withColumn(
        "__cell", F.shiftrightunsigned("__point", 64 - RING_BITS).cast("int")
    )
    counts = {r["__cell"]: r["count"] for r in on_ring.groupBy("__cell").count().collect()}
    plan = rows.sparkSession.createDataFrame(place_counts(counts, shards, load_factor, virtual_nodes), _PLAN_SCHEMA)
    in_cell = Window.partitionBy("__cell").orderBy("__point", *others)
    ranked = on_ring.withColumn("__rank", F.row_number().over(in_cell).cast("long") - 1)
    run = F.element_at(F.filter("__runs", lambda r: r["first"] <= F.col("__rank")), -1)
    return (
        ranked.join(F.broadcast(plan), "__cell")
        .withColumn("__run", run)
        .select(
            *others,
            F.col("__run.shard").alias("shard"),
            (F.col("__run.slot") + F.col("__rank") - F.col("__run.first")).alias("slot"),
        )
    )


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; shards differ by one document at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    )
    return assign_shards(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
