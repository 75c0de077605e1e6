"""Connected components of a link table, as Spark joins.

Alternates two steps until nothing changes: every node's larger neighbours are
linked to the smallest node it knows, then its smaller ones.  Long chains fold
in a number of rounds that grows with the logarithm of their length.  Each
round is written to the shared checkpoint folder, so lost executors cost no
more than one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One star step over links (a, b), where b < a."""
    if larger:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) of every node in ``links`` (a, b) but the components' smallest nodes.

    ``component`` is the smallest node that can be reached.
    """
    now = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name
    )
    while True:
        now = stored(_to_smallest(_to_smallest(now, larger=True), larger=False), name)
        # Done when all links are stars: one link per node, and no centre links on.
        centres = now.select(F.col("b").alias("a")).distinct()
        repeated = now.groupBy("a").count().where("count > 1").select("a")
        if now.join(centres, "a", "left_semi").isEmpty() and repeated.isEmpty():
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
