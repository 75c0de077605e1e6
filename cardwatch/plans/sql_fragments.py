"""Shared pieces of the reference SQL (DuckDB dialect) used to test the jobs.

The input tables are views named ``payment_messages``, ``txn_bronze`` and
``alert_history``.  Time arithmetic goes through epoch microseconds so the
results do not depend on the session time zone.
"""

from __future__ import annotations

BRONZE_COLUMNS_SQL = (
    "transaction_id, user_id, merchant_id, amount, currency, country, channel, "
    "raw_timestamp, device_id, is_injected_anomaly, event_time"
)

VALID_CTE = """valid AS (
  SELECT transaction_id, user_id, merchant_id, amount, upper(currency) AS currency, country, channel,
         raw_timestamp, device_id, is_injected_anomaly, event_time
  FROM txn_bronze
  WHERE transaction_id IS NOT NULL AND event_time IS NOT NULL AND amount IS NOT NULL
    AND NOT isnan(amount) AND amount > 0 AND amount < 10000 AND upper(currency) = 'CHF'
)"""

SILVER_CTE = (
    VALID_CTE
    + """,
silver AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY transaction_id
      ORDER BY event_time, amount, user_id NULLS FIRST, merchant_id NULLS FIRST, currency NULLS FIRST,
               country NULLS FIRST, channel NULLS FIRST, raw_timestamp NULLS FIRST, device_id NULLS FIRST,
               is_injected_anomaly NULLS FIRST) AS rn
    FROM valid)
  WHERE rn = 1
)"""
)


def window_start_sql(ts: str, seconds: int) -> str:
    """Epoch-aligned window start of ``ts`` for windows of ``seconds``."""
    return f"to_timestamp(epoch_us({ts}) // {seconds * 1_000_000} * {seconds})"


def utc_date_sql(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def profile_cte(seconds: int = 300) -> str:
    """Per user and window: mean, sample stddev, max, count and label."""
    return f"""profile AS (
  SELECT window_start, window_start + INTERVAL {seconds} SECOND AS window_end, user_id,
         avg(amount) AS avg_amount, stddev_samp(amount) AS std_amount, max(amount) AS max_amount,
         count(*) AS tx_count, bool_or(coalesce(is_injected_anomaly, false)) AS labelled
  FROM (SELECT *, {window_start_sql("event_time", seconds)} AS window_start FROM silver)
  GROUP BY window_start, user_id
)"""


def flag_sql(k: float = 3.0, limit: float = 2000.0) -> str:
    return f"(coalesce(max_amount > avg_amount + {k} * std_amount, false) OR max_amount > {limit})"


ALERT_COLUMNS_SQL = "window_start, window_end, user_id, avg_amount, std_amount, max_amount, tx_count"

FLAT_ALERTS_CTE = """alerts AS (
  SELECT "window"."start" AS window_start, "window"."end" AS window_end, user_id, avg_amount, std_amount,
         max_amount, tx_count, is_anomaly
  FROM alert_history
)"""
