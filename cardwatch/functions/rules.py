"""Anomaly rules over a window profile (mean, sample stddev, max)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION, DetectionRules


def sigma_rule(k: float = DEFAULT_DETECTION.k) -> Column:
    """``max > avg + k * std``, strict and upper tail only.

    Null when the window has one row (null stddev).  Because the maximum is
    part of its own baseline its z-score is at most ``(n-1)/sqrt(n)``, so with
    ``k = 3`` the rule cannot fire below 11 rows.
    """
    return F.col("max_amount") > F.col("avg_amount") + F.lit(k) * F.col("std_amount")


def absolute_rule(limit: float = DEFAULT_DETECTION.limit) -> Column:
    """``max > limit``, strict."""
    return F.col("max_amount") > F.lit(limit)


def anomaly_flag(rules: DetectionRules = DEFAULT_DETECTION) -> Column:
    """Either rule, with a null sigma test counting as false; never null."""
    return F.coalesce(sigma_rule(rules.k), F.lit(False)) | F.coalesce(absolute_rule(rules.limit), F.lit(False))
