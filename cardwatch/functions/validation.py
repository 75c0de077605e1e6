"""Validation predicates between bronze and silver.

Null tests come before range tests, and each predicate is written so that
a null input yields false (never null) when combined with ``valid``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CLEANING, CleaningRules

# Rejection reasons, in the order the tests are applied.
REJECT_REASONS = [
    "missing_id",
    "missing_event_time",
    "missing_amount",
    "amount_out_of_range",
    "wrong_currency",
]
VALID_OUTCOME = "valid"


def has_required(columns: tuple[str, ...] = ("transaction_id", "event_time", "amount")) -> Column:
    """All of ``columns`` are non-null."""
    out = F.lit(True)
    for c in columns:
        out = out & F.col(c).isNotNull()
    return out


def amount_in_range(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """``low < amount < high``, both bounds exclusive; NaN fails."""
    a = F.col("amount")
    return (a > F.lit(rules.low)) & (a < F.lit(rules.high)) & ~F.isnan(a)


def currency_is(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Currency equals the wanted code; apply after upper-casing."""
    return F.col("currency") == F.lit(rules.currency)


def is_valid(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Conjunction of every validation test, for ``where``.

    Null (and so filtered out) when a tested column is null.  Kept as a plain
    conjunction so the null and range tests reach the Parquet scan as pushed
    filters.
    """
    return has_required() & amount_in_range(rules) & currency_is(rules)


def is_valid_flag(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """The same tests as a column value: true or false, never null."""
    return F.coalesce(is_valid(rules), F.lit(False))


def validation_outcome(rules: CleaningRules = DEFAULT_CLEANING) -> Column:
    """Name of the first failing test, or ``'valid'``."""
    return (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_id"))
        .when(F.col("event_time").isNull(), F.lit("missing_event_time"))
        .when(F.col("amount").isNull(), F.lit("missing_amount"))
        .when(~F.coalesce(amount_in_range(rules), F.lit(False)), F.lit("amount_out_of_range"))
        .when(~F.coalesce(currency_is(rules), F.lit(False)), F.lit("wrong_currency"))
        .otherwise(F.lit(VALID_OUTCOME))
    )
