"""Alert statistics of weeks and months from one stored summary per day.

Counts, sums and maxima of days add up; distinct users do not.  Each day
therefore keeps a sketch of its users, and the sketches of a period merge into
one that counts a user once, however many days they alerted on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.reports import with_event_date
from cardwatch.operators.sketches import distinct_sketch


def daily_summaries(alerts: DataFrame) -> DataFrame:
    """One mergeable row per UTC day of window start, whatever the number of alerts."""
    return with_event_date(alerts).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("anomaly_count"),
        F.sum("max_amount").alias("total_max_amount"),
        F.max("max_amount").alias("max_anomaly_amount"),
        distinct_sketch("user_id").alias("users"),
    )


def period_stats(summaries: DataFrame) -> DataFrame:
    """Statistics per week (from Monday) and per calendar month over ``daily_summaries``.

    ``users_with_anomalies`` is an estimate within about 1%, and exact for a
    few thousand users or less.
    """
    starts = F.array(*[
        F.struct(F.lit(name).alias("period"), F.trunc("event_date", name).alias("period_start")) for name in ("week", "month")
    ])
    return summaries.select("*", F.inline(starts)).groupBy("period", "period_start").agg(
        F.sum("anomaly_count").alias("anomaly_count"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_with_anomalies"),
        (F.sum("total_max_amount") / F.sum("anomaly_count")).alias("avg_anomaly_amount"),
        F.max("max_anomaly_amount").alias("max_anomaly_amount"),
    )
