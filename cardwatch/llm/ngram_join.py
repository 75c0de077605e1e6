"""Link texts whose word n-gram sets overlap by a Jaccard similarity of 0.75 or more.

Every text becomes a set of shingles in one global order, frequent shingles
last.  Two similar sets must share a shingle in their first quarter, so only
those prefixes are compared across the corpus; most shingles occur once and
drop out there.  Sets that share prefixes meet in groups of bounded size,
where a prefix tree holds them: sets with a common beginning share its
branches and their partial overlaps, and a branch is left as soon as the
lengths below it rule out enough overlap.  Texts that still share a prefix
shingle across different groups are compared afterwards, so no link is lost.

Equal sets are one class from the start, and only links that join components
are kept, never all pairs of a group.  Shingles are 64-bit hashes.  Texts
without words have an empty set and link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.columns import read_table
from cardwatch.llm.components import components
from cardwatch.llm.repeats import ROW_KEY, with_row_key
from cardwatch.llm.shingles import Shingler, mix
from cardwatch.llm.storage import stored

FREQUENT_FROM = 16
FREQUENT_LIMIT = 1_000_000  # longs sent to every executor, 8 MB
GROUP_SETS = 400
BROADCAST_ROWS = 1_000_000
_TOP = np.uint64(1 << 63)


def similar(overlap: int, a: int, b: int) -> bool:
    """Whether sets of sizes ``a`` and ``b`` with that overlap have a Jaccard similarity of 0.75."""
    return 7 * overlap >= 3 * (a + b)


def prefix_size(n: int) -> int:
    """So many first shingles of a set that any similar set holds one of them in its own prefix."""
    return n - -(-3 * n // 4) + 1


class GlobalOrder:
    """Puts shingles in the order of the whole corpus: by hash, the frequent ones last."""

    def __init__(self, frequent: np.ndarray):
        self.frequent = np.sort(frequent.astype(np.uint64))
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[self.frequent & np.uint64((1 << 22) - 1)] = True

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        keys = shingles >> np.uint64(1)
        at = np.flatnonzero(self.maybe[keys & np.uint64((1 << 22) - 1)])
        if len(at):
            place = np.minimum(np.searchsorted(self.frequent, keys[at]), len(self.frequent) - 1)
            keys[at[self.frequent[place] == keys[at]]] |= _TOP
            keys.sort()
        return keys


def class_of(shingles: np.ndarray) -> int:
    """A hash that equal sets share."""
    return int(mix(np.array([np.add.reduce(mix(shingles)) + np.uint64(len(shingles))])).view(np.int64)[0])


class PrefixTree:
    """Ordered sets stored by their common beginnings."""

    __slots__ = ("keys", "children", "ends", "depth", "least", "most", "only")

    def __init__(self, keys: np.ndarray, depth: int):
        self.keys, self.depth = keys, depth
        self.children: dict[int, PrefixTree] = {}
        self.ends: int | None = None  # the set that ends here
        self.least, self.most = 1 << 60, 0  # sizes of the sets below
        self.only: int | None = None  # the set below, while there is just one

    def add(self, keys: np.ndarray, name: int) -> None:
        node, size = self, len(keys)
        while True:
            node.only = name if not node.most else None
            node.least, node.most = min(node.least, size), max(node.most, size)
            if node.depth == size:
                node.ends = name
                return
            first = int(keys[node.depth])
            child = node.children.get(first)
            if child is None:
                child = node.children[first] = PrefixTree(keys[node.depth :], size)
                child.least = child.most = size
                child.only = child.ends = name
                return
            n = min(len(child.keys), size - node.depth)
            differ = np.flatnonzero(child.keys[:n] != keys[node.depth : node.depth + n])
            shared = int(differ[0]) if len(differ) else n
            if shared < len(child.keys):
                fork = node.children[first] = PrefixTree(child.keys[:shared], node.depth + shared)
                fork.least, fork.most, fork.only = child.least, child.most, child.only
                child.keys = child.keys[shared:]
                fork.children[int(child.keys[0])] = child
                child = fork
            node = child

    def links(self, keys: np.ndarray, joined) -> Iterator[int]:
        """Similar sets, leaving out every set for which ``joined`` already holds."""
        size = len(keys)
        stack = [(self, 0)]
        while stack:
            node, overlap = stack.pop()
            if node.ends is not None and similar(overlap, size, node.depth) and not joined(node.ends):
                yield node.ends
            for child in node.children.values():
                if not similar(min(size, child.most), size, child.least):
                    continue
                if child.only is not None and joined(child.only):
                    continue
                at = np.searchsorted(keys, child.keys)
                hits = overlap + int(np.count_nonzero(keys[np.minimum(at, size - 1)] == child.keys))
                left = min(size - int(at[-1]), child.most - child.depth)
                if similar(hits + left, size, child.least):
                    stack.append((child, hits))


def link_group(names: list[int], sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all sets of a group which similar pairs connect."""
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    tree, found = PrefixTree(np.empty(0, np.uint64), 0), []
    for i, keys in enumerate(sets):
        for j in tree.links(keys, lambda j: find(j) == find(i)):
            found.append((names[i], names[j]))
            root[find(i)] = find(j)
        tree.add(keys, i)
    return found


def frequent_shingles(docs: DataFrame, text: str, limit: int = FREQUENT_LIMIT) -> np.ndarray:
    """Shingles that many texts share, at most ``limit`` of them.

    They only set the order, so which ones are listed changes the speed and
    never the result.  Each task reports the shingles that it met twice.
    """

    def repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, n = np.unique(np.concatenate(parts) if parts else np.empty(0, np.uint64), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(keys[n > 1].view(np.int64)), pa.array(n[n > 1])], ["key", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        size, shingler = 0, Shingler()
        for keys in shingler.sets(t.as_py() for batch in batches for t in batch.column(0)):
            parts.append(keys >> np.uint64(1))
            size += len(keys)
            if size > 8_000_000:
                yield repeated(parts)
                parts, size = [], 0
        yield repeated(parts)

    counted = docs.select(F.col(text)).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    often = stored(counted.where(F.col("n") >= FREQUENT_FROM), "frequent_shingles")
    powers = {r["p"]: r["count"] for r in often.groupBy(F.floor(F.log2("n")).alias("p")).count().collect()}
    least, total = FREQUENT_FROM, 0
    for power in sorted(powers, reverse=True):
        total += powers[power]
        if total > limit:
            least = 2 ** (power + 1)
            break
    return often.where(F.col("n") >= least).select("key").toPandas()["key"].to_numpy(np.int64)


def _shared_prefixes(docs: DataFrame, text: str, frequent) -> DataFrame:
    """(key, node, size, leader) of prefix shingles that several classes share.

    ``leader`` is the smallest class of the shingle.  One shuffle sorts the
    prefixes by shingle; a task then passes over them once.
    """

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, shingler, seen = GlobalOrder(frequent.value), Shingler(), set()
        for batch in batches:
            keys, nodes, sizes, lengths = [], [], [], []
            for found in shingler.sets(t.as_py() for t in batch.column(0)):
                if len(found) and (node := class_of(found)) not in seen:
                    seen.add(node)
                    keys.append(order(found)[: prefix_size(len(found))])
                    nodes.append(node)
                    sizes.append(len(found))
                    lengths.append(len(keys[-1]))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)),
                     pa.array(np.repeat(np.array(nodes, np.int64), lengths)),
                     pa.array(np.repeat(np.array(sizes, np.int32), lengths))], ["key", "node", "size"],
                )

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, node, size = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)
        leader, more = 0, False  # of the row held back: the first class of its shingle, and whether others came before
        for batch in batches:
            if not batch.num_rows:
                continue
            key = np.concatenate((key, batch.column(0).to_numpy()))
            node = np.concatenate((node, batch.column(1).to_numpy()))
            size = np.concatenate((size, batch.column(2).to_numpy()))
            new = np.concatenate(([True], (key[1:] != key[:-1]) | (node[1:] != node[:-1])))
            key, node, size = key[new], node[new], size[new]
            starts = np.concatenate(([True], key[1:] != key[:-1]))
            first = np.maximum.accumulate(np.where(starts, np.arange(len(key)), 0))
            leaders = np.where(first == 0, leader if more else node[0], node[first])
            before = ~starts
            before[0] = more
            after = np.concatenate((~starts[1:], [False]))
            use = np.flatnonzero((before | after)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(a[use]) for a in (key, node, size, leaders)], names)
            leader, more = int(leaders[-1]), bool(before[-1])
            key, node, size = key[-1:], node[-1:], size[-1:]
        if more:
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in (key, node, size, np.array([leader]))], names)

    names = ["key", "node", "size", "leader"]
    rows = docs.select(F.col(text)).mapInArrow(prefixes, "key long, node long, size int")
    return rows.repartition("key").sortWithinPartitions("key", "node").mapInArrow(
        shared, "key long, node long, size int, leader long"
    )


def _links(docs: DataFrame, text: str, members: DataFrame, groups: DataFrame, frequent) -> DataFrame:
    """Links (a, b) inside each group; ``groups`` holds (grp, part, node)."""
    texts = members.groupBy("node").agg(F.min(F.struct(*ROW_KEY)).alias("row"))
    wanted = stored(
        groups.join(texts, "node").groupBy("row").agg(F.collect_set(F.struct("grp", "part")).alias("__groups"))
        .select("row.*", "__groups"), "grouped_texts",
    )
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)

    @F.pandas_udf("node long, keys binary")
    def ordered(texts: pd.Series) -> pd.DataFrame:
        order = GlobalOrder(frequent.value)
        rows = [(class_of(s), order(s).tobytes()) for s in Shingler().sets(texts)]
        return pd.DataFrame(rows, columns=["node", "keys"])

    def link(group: pa.Table) -> pa.Table:
        first = dict(zip(group["node"].to_pylist(), group["keys"].to_pylist(), strict=True))
        found = link_group(list(first), [np.frombuffer(k, np.uint64) for k in first.values()])
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    sets = docs.select(*ROW_KEY, text).join(wanted, list(ROW_KEY)).select("__groups", ordered(F.col(text)).alias("s"))
    in_groups = sets.select(F.inline("__groups"), "s.node", "s.keys")
    return in_groups.groupBy("grp", "part").applyInArrow(link, "a long, b long")


def _first_groups(shared: DataFrame) -> DataFrame:
    """Each class beside the smallest class that it shares a prefix shingle with.

    Large groups are dealt into parts that all hold the group's first class.
    Classes that share little are left for the comparison across groups.
    """
    near = shared.groupBy("node").agg(
        F.min("leader").alias("grp"), F.count(F.lit(1)).alias("n"), F.first("size").alias("size")
    ).where("10 * n >= size")
    sizes = near.where("node <> grp").groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / GROUP_SETS).cast("int").alias("parts"))
    dealt = near.where("node <> grp").join(sizes, "grp").select(
        "grp", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"), "node"
    )
    return dealt.union(sizes.select("grp", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), F.col("grp")))


def _open_rows(shared: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``shared`` whose shingle lies in several components, with the one it is most common in."""
    labelled = shared.join(found, "node", "left").select(
        "key", "node", "size", F.coalesce("component", "node").alias("component")
    )
    counts = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = counts.groupBy("key").agg(F.max(F.struct("n", "component")).alias("home"), F.count(F.lit(1)).alias("several"))
    return labelled.join(mixed.where("several > 1").select("key", "home"), "key")


def _homes(open_: DataFrame) -> DataFrame:
    """(node, grp, inside): the largest component near each class, and whether the class is in it."""
    near = open_.groupBy("node").agg(
        F.max("home").alias("home"), F.first("component").alias("component")
    )
    return near.select(
        "node", F.col("home.component").alias("grp"), (F.col("component") == F.col("home.component")).alias("inside")
    )


def _outsider_groups(homes: DataFrame) -> DataFrame:
    """Groups in which every class outside a component meets all others near it.

    Members and outsiders are dealt into numbered parts, and each part of
    outsiders is grouped with every other part.  Members already belong
    together and are not compared again.
    """
    count = lambda rows: F.ceil(F.count(F.when(rows, 1)) * 2 / GROUP_SETS).cast("int")
    sizes = homes.groupBy("grp").agg(count(F.col("inside")).alias("members"), count(~F.col("inside")).alias("outsiders"))
    own = F.when(F.col("inside"), F.pmod(F.xxhash64("node"), "members")).otherwise(
        F.col("members") + F.pmod(F.xxhash64("node"), "outsiders")
    )
    parts = F.col("members") + F.col("outsiders")
    dealt = homes.join(sizes.where("outsiders > 0"), "grp").withColumn("own", own.cast("int"))
    first = F.when(F.col("inside"), F.col("members")).otherwise(0)
    return dealt.withColumn("other", F.explode(F.sequence(first, parts - 1))).select(
        "grp", (F.least("own", "other").cast("long") * (1 << 31) + F.greatest("own", "other")).alias("part"), "node"
    )


def _across_groups(open_: DataFrame, homes: DataFrame) -> DataFrame:
    """Pairs that never met in a group and share enough prefix shingles to be similar, by first class."""
    rows = open_.select("key", "node", "size", "component").join(homes.select("node", "grp"), "node", "left")
    a, b = rows.alias("a"), rows.alias("b")
    pairs = a.join(b, F.expr("a.key = b.key and a.node < b.node and a.component <> b.component "
                             "and coalesce(a.grp <> b.grp, true) and 4 * a.size >= 3 * b.size and 4 * b.size >= 3 * a.size"))
    counted = pairs.groupBy(F.col("a.node").alias("grp"), F.col("b.node").alias("node")).agg(
        F.count(F.lit(1)).alias("n"), F.first("a.size").alias("sa"), F.first("b.size").alias("sb")
    )
    # What lies behind a prefix is at most three quarters of its set.
    able = counted.where("7 * (n + floor(3 * greatest(sa, sb) / 4)) >= 3 * (sa + sb)")
    pairs = able.select("grp", F.pmod(F.xxhash64("node"), F.lit(16)).cast("int").alias("part"), "node")
    return pairs.union(pairs.select("grp", "part", F.col("grp").alias("node")).distinct())


def similar_texts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``is_first``.

    ``component_id`` is the smallest id that links lead to, and ``is_first``
    marks the text that has it.  The id keeps its name.  A text that links with nothing is its own
    component.  The two row keys name the document where ids are null or
    repeat.
    """
    spark = docs.sparkSession
    keyed = with_row_key(docs.select(doc_id, text), doc_id, text)

    @F.pandas_udf("n_shingles long, node long")
    def classes(texts: pd.Series) -> pd.DataFrame:
        rows = [(len(s), class_of(s) if len(s) else None) for s in Shingler().sets(texts)]
        sizes, nodes = zip(*rows) if rows else ((), ())
        # An integer array: beside nulls, pandas would turn the hashes into floats.
        return pd.DataFrame({"n_shingles": sizes, "node": pd.array(nodes, dtype="Int64")})

    members = stored(
        keyed.select(*ROW_KEY, F.col(doc_id).alias("doc"), classes(F.col(text)).alias("c")).select(*ROW_KEY, "doc", "c.*"),
        "shingle_classes",
    )
    frequent = spark.sparkContext.broadcast(frequent_shingles(docs, text))
    shared = stored(_shared_prefixes(keyed, text, frequent), "shared_prefixes")
    links = stored(_links(keyed, text, members, _first_groups(shared), frequent), "links")
    found = components(links)
    homes = stored(_homes(_open_rows(shared, found)), "nearest_components")
    links = links.union(stored(_links(keyed, text, members, _outsider_groups(homes), frequent), "links"))
    found = components(links)
    others = stored(_across_groups(_open_rows(shared, found), homes), "pairs_across_groups")
    if not others.isEmpty():
        found = components(links.union(_links(keyed, text, members, others, frequent)))
    labelled = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.struct(F.col("doc").isNull(), "doc", *ROW_KEY)
    heads = labelled.where("component is not null").groupBy("component").agg(F.min(first).alias("head"))
    same = [F.col(f"head.{k}") == F.col(k) for k in ROW_KEY]
    return labelled.join(heads, "component", "left").select(
        *ROW_KEY, F.col("doc").alias(doc_id), "n_shingles",
        F.coalesce("head.doc", "doc").alias("component_id"),
        F.coalesce(same[0] & same[1], F.lit(True)).alias("is_first"),
    )


def one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first text of each group of similar ones.

    Texts without words all stay.  Rows that repeat as a whole count as similar.
    """
    first = stored(similar_texts(docs, doc_id, text).where("is_first").select(*ROW_KEY), "first_texts")
    kept = with_row_key(docs, doc_id, text).join(first.distinct(), list(ROW_KEY), "left_semi")
    if not first.groupBy(*ROW_KEY).count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(list(ROW_KEY))
    return kept.drop(*ROW_KEY)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shingle count and the group of near copies it belongs to."""
    return similar_texts(read_table(spark, data_dir, "documents")).drop(*ROW_KEY, "is_first")
