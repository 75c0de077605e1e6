"""Bronze to silver: normalise, validate, reject, deduplicate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_CLEANING, CleaningRules
from cardwatch.functions.validation import VALID_OUTCOME, is_valid, validation_outcome
from cardwatch.schema import BRONZE_COLUMNS

# Tie-break of batch deduplication: earliest event time, then lowest
# amount, then the remaining columns in table order (nulls first).
SILVER_ORDER = [
    "event_time",
    "amount",
    "user_id",
    "merchant_id",
    "currency",
    "country",
    "channel",
    "raw_timestamp",
    "device_id",
    "is_injected_anomaly",
]


def normalize(df: DataFrame) -> DataFrame:
    """Coerce ``amount`` to double and upper-case ``currency`` without trimming."""
    return df.withColumn("amount", F.col("amount").try_cast("double")).withColumn(
        "currency", F.upper(F.col("currency"))
    )


def valid_only(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Normalised rows that pass every validation test."""
    return normalize(df).where(is_valid(rules))


def with_outcome(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING, name: str = "outcome") -> DataFrame:
    """Normalised rows tagged with their validation outcome."""
    return normalize(df).withColumn(name, validation_outcome(rules))


def rejected(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Side output: rows failing validation, with the first rule they break."""
    tagged = with_outcome(df, rules, "reject_reason")
    return tagged.where(F.col("reject_reason") != F.lit(VALID_OUTCOME))


def rejection_counts(df: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Rows per validation outcome (only outcomes that occur)."""
    return with_outcome(df, rules).groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))


def first_per_key(df: DataFrame, key: str, order: list[str], columns: list[str] | None = None) -> DataFrame:
    """Batch deduplication: per ``key`` the row that is smallest in ``order``.

    Implemented as ``min(struct(order..., rest...))`` grouped by key, a
    partial-then-final aggregation: a hot key (one id repeated millions of
    times) is combined inside each map task before the shuffle, unlike a
    ``row_number`` window which sends every copy to one task.  Nulls sort
    first within the struct.
    """
    columns = list(columns or df.columns)
    rest = [c for c in columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest])
    best = df.groupBy(key).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(key) if c == key else F.col("_best").getField(c).alias(c) for c in columns])


def deduplicate(
    df: DataFrame,
    key: str = "transaction_id",
    bounded: bool = False,
    order: list[str] | None = None,
) -> DataFrame:
    """One row per ``key``.

    On a stream this is Spark's stateful dedup, where the first arrival wins:
    ``dropDuplicates`` keeps the key for ever; with ``bounded=True``,
    ``dropDuplicatesWithinWatermark`` lets state expire with the watermark
    (the stream must already carry one).  In batch the survivor is the row
    smallest in ``order`` (default: earliest event time, then lowest amount,
    then the other columns in table order).
    """
    if df.isStreaming:
        return df.dropDuplicatesWithinWatermark([key]) if bounded else df.dropDuplicates([key])
    return first_per_key(df, key, order or [c for c in SILVER_ORDER if c in df.columns])


def silver(bronze: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Batch silver: validate first, so an invalid copy never claims an id, then deduplicate."""
    return deduplicate(valid_only(bronze, rules).select(*BRONZE_COLUMNS))


def silver_columns(bronze: DataFrame, needed: list[str], rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Batch silver reduced to ``transaction_id`` and the ``needed`` columns.

    The survivor's values in ``needed`` depend only on the tie-break order up
    to the last needed column: copies equal on that prefix agree on every
    needed column.  So the dedup carries just that prefix, and the scan reads
    just the columns validation and the prefix use.  Detection needs
    ``event_time, amount, user_id``: 5 of 11 bronze columns cross the shuffle.
    """
    last = max(SILVER_ORDER.index(c) for c in needed)
    prefix = SILVER_ORDER[: last + 1]
    valid = valid_only(bronze, rules).select("transaction_id", *prefix)
    return first_per_key(valid, "transaction_id", prefix).select("transaction_id", *needed)


def silver_from_messages(parsed: DataFrame, rules: CleaningRules = DEFAULT_CLEANING) -> DataFrame:
    """Silver from parsed messages: per id the valid row of the earliest delivery.

    ``parsed`` carries ``sequence_number``; repeated deliveries collapse and
    invalid copies never win.
    """
    valid = valid_only(parsed, rules)
    firsts = first_per_key(valid, "transaction_id", ["sequence_number"], ["sequence_number", *BRONZE_COLUMNS])
    return firsts.select(*BRONZE_COLUMNS)
