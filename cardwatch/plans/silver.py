"""Bronze-level jobs: normalisation, validation, deduplication and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import clean, evaluation, quality, sketches
from cardwatch.plans.inputs import BRONZE, load
from cardwatch.schema import BRONZE_COLUMNS
from cardwatch.plans.sql_fragments import BRONZE_COLUMNS_SQL, SILVER_CTE, VALID_CTE, utc_date_sql
from cardwatch.sources.tables import Layout, publish_table, run_folder


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, BRONZE)


def normalize_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row with amount coerced and currency upper-cased."""
    return clean.normalize(_bronze(spark, data_dir)).select(*BRONZE_COLUMNS)


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows passing validation; repeats stay."""
    return clean.valid_only(_bronze(spark, data_dir)).select(*BRONZE_COLUMNS)


def rejected_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows failing validation, each with the first rule it breaks."""
    return clean.rejected(_bronze(spark, data_dir)).select(*BRONZE_COLUMNS, "reject_reason")


def quarantine_rejected(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Replace the quarantine table of ``layout`` by the rejected rows and return its content."""
    layout = layout or Layout(run_folder(spark, "quarantine"))
    return publish_table(rejected_transactions(spark, data_dir), layout.quarantine)


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows per validation outcome."""
    return clean.rejection_counts(_bronze(spark, data_dir))


def deduplicated_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch silver: valid bronze rows, one per transaction id."""
    return clean.silver(_bronze(spark, data_dir))


def rebuild_silver(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Rebuild the silver table of ``layout`` from a bronze snapshot, replacing its contents."""
    layout = layout or Layout(run_folder(spark, "rebuild_silver"))
    return publish_table(clean.silver(_bronze(spark, data_dir)), layout.silver)


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several valid rows, and whether their amounts disagree."""
    return quality.duplicate_transaction_ids(_bronze(spark, data_dir))


def bronze_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per bronze column."""
    return quality.null_profile(_bronze(spark, data_dir))


def approx_distinct_ids_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct valid ids per UTC day: the size of the dedup state."""
    return sketches.approx_distinct_ids_per_day(_bronze(spark, data_dir))


def daily_transaction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean transaction volume per UTC day of event time."""
    return evaluation.daily_transaction_volume(
        clean.silver_columns(_bronze(spark, data_dir), ["event_time", "amount", "user_id"])
    )


# Reference SQL (DuckDB) stating what each job returns; tests compare them.
NORMALIZE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_id, merchant_id, amount, upper(currency) AS currency, country, channel,
       raw_timestamp, device_id, is_injected_anomaly, event_time
FROM txn_bronze"""

VALID_TRANSACTIONS_SQL = f"""
WITH {VALID_CTE}
SELECT {BRONZE_COLUMNS_SQL} FROM valid"""

_OUTCOME_SQL = """CASE
    WHEN transaction_id IS NULL THEN 'missing_id'
    WHEN event_time IS NULL THEN 'missing_event_time'
    WHEN amount IS NULL THEN 'missing_amount'
    WHEN isnan(amount) OR NOT (amount > 0 AND amount < 10000) THEN 'amount_out_of_range'
    WHEN upper(currency) IS DISTINCT FROM 'CHF' THEN 'wrong_currency'
    ELSE 'valid' END"""

REJECTED_TRANSACTIONS_SQL = f"""
SELECT * FROM (
  SELECT transaction_id, user_id, merchant_id, amount, upper(currency) AS currency, country, channel,
         raw_timestamp, device_id, is_injected_anomaly, event_time, {_OUTCOME_SQL} AS reject_reason
  FROM txn_bronze)
WHERE reject_reason <> 'valid'"""

REJECTION_COUNTS_SQL = f"""
SELECT {_OUTCOME_SQL} AS outcome, count(*) AS row_count FROM txn_bronze GROUP BY 1"""

SILVER_SQL = f"""
WITH {SILVER_CTE}
SELECT {BRONZE_COLUMNS_SQL} FROM silver"""

DUPLICATE_TRANSACTION_IDS_SQL = f"""
WITH {VALID_CTE}
SELECT transaction_id, count(*) AS copies, count(DISTINCT amount) AS distinct_amounts,
       min(event_time) AS first_event_time
FROM valid GROUP BY transaction_id HAVING count(*) >= 2"""

BRONZE_NULL_PROFILE_SQL = """
SELECT column_name, null_count, row_count FROM (
  SELECT count(*) AS row_count,
         count(*) - count(transaction_id) AS transaction_id, count(*) - count(user_id) AS user_id,
         count(*) - count(merchant_id) AS merchant_id, count(*) - count(amount) AS amount,
         count(*) - count(currency) AS currency, count(*) - count(country) AS country,
         count(*) - count(channel) AS channel, count(*) - count(raw_timestamp) AS raw_timestamp,
         count(*) - count(device_id) AS device_id, count(*) - count(is_injected_anomaly) AS is_injected_anomaly,
         count(*) - count(event_time) AS event_time
  FROM txn_bronze)
UNPIVOT (null_count FOR column_name IN (transaction_id, user_id, merchant_id, amount, currency, country,
         channel, raw_timestamp, device_id, is_injected_anomaly, event_time))"""

DAILY_TRANSACTION_VOLUME_SQL = f"""
WITH {SILVER_CTE}
SELECT {utc_date_sql("event_time")} AS event_date, count(*) AS transactions, count(DISTINCT user_id) AS users,
       sum(amount) AS total_amount, max(amount) AS max_amount
FROM silver GROUP BY 1"""
