"""Gapless ranks over any number of rows, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored

_PLACE = "__place"
_TASK_BITS = 33  # below these bits, monotonically_increasing_id counts the rows of one task


def ranked(rows: DataFrame, order: list[str], group: str | None = None, name: str = "ranked") -> DataFrame:
    """``rows`` with ``rank``, their place from 0 in ``order`` (nulls first), and ``group_size``.

    With ``group`` each of its values (null is one) has ranks of its own.  All
    columns are sorted once across the cluster by ranges, so a group of any
    size is spread over many tasks; only one small row per task and group is
    counted up.  Rows that are equal in ``order`` take neighbouring ranks.
    """
    keys = [group, *order] if group else order
    dealt = rows.withColumn(_PLACE, F.monotonically_increasing_id()).repartitionByRange(*keys, _PLACE)
    laid = stored(
        dealt.drop(_PLACE).sortWithinPartitions(*keys).withColumn(_PLACE, F.monotonically_increasing_id()), name
    )
    task = F.shiftright(_PLACE, _TASK_BITS)
    label = F.col(group) if group else F.lit(0)
    parts = laid.groupBy(label.alias("part_group"), task.alias("part")).agg(
        F.min(_PLACE).alias("first"), F.count(F.lit(1)).alias("many")
    )
    whole = Window.partitionBy("part_group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "part_group", "part", "first",
        F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"),
        F.sum("many").over(whole).alias("group_size"),
    )
    same = label.eqNullSafe(F.col("part_group")) & (task == F.col("part"))
    return laid.join(parts, same).select(
        *[F.col(f"`{c}`") for c in rows.columns],
        (F.col("before") + F.col(_PLACE) - F.col("first")).alias("rank"),
        "group_size",
    )
