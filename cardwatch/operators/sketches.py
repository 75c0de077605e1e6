"""Approximate distinct counts and heavy hitters for large tables.

Distinct counts use Apache DataSketches HLL sketches (``hll_sketch_agg``):
each map task builds one fixed-size sketch per group and only sketches
cross the shuffle, however many distinct values there are.  Below a few
thousand distinct values the sketch keeps exact coupons, so small groups
come out exact; above, the relative error at ``lg_k = 16`` is about 0.4%.
Sketches are mergeable (``hll_union_agg``), which lets a stream keep them
as state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CLEANING, CleaningRules
from cardwatch.functions.time import utc_date
from cardwatch.operators.clean import valid_only
from cardwatch.operators.reports import with_event_date

DEFAULT_LG_K = 16


def sketch_input(c: Column | str) -> Column:
    """Value fed to a sketch: text with a one-character prefix.

    The sketch skips empty strings; the prefix keeps ``''`` a value of its
    own while leaving null as null (skipped), and distinct inputs stay
    distinct.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.concat(F.lit("v"), col.cast("string"))


def distinct_sketch(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """HLL sketch (binary) of the non-null values of ``c``."""
    return F.hll_sketch_agg(sketch_input(c), lg_k)


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c``."""
    return F.hll_sketch_estimate(distinct_sketch(c, lg_k))


def approx_users_per_day(alerts: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per UTC day of window start: estimated distinct users and exact alert rows."""
    return with_event_date(alerts).groupBy("event_date").agg(
        approx_distinct("user_id", lg_k).alias("users_with_anomalies"),
        F.count(F.lit(1)).alias("anomaly_count"),
    )


def approx_distinct_ids_per_day(
    bronze: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, lg_k: int = DEFAULT_LG_K
) -> DataFrame:
    """Per UTC day of event time: estimated distinct valid ids and exact valid rows.

    This sizes the key state that the silver stream's deduplication keeps.
    """
    valid = valid_only(bronze, rules)
    return valid.groupBy(utc_date("event_time").alias("event_date")).agg(
        approx_distinct("transaction_id", lg_k).alias("distinct_ids"),
        F.count(F.lit(1)).alias("valid_rows"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, name: str = "anomaly_count") -> DataFrame:
    """Keys holding at least ``share`` of all rows, most first.

    Per-key counts are combined inside each map task before the shuffle, so
    a key holding a third of the rows costs one partial row per task.  The
    total is a scalar subquery evaluated once, not a join.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(name) >= F.lit(share) * total).orderBy(F.desc(name), F.asc_nulls_first(key))
