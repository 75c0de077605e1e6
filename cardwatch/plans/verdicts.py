"""Jobs over the log of detection verdicts, and over windows and messages as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import masking, periods, quality, verdicts
from cardwatch.operators.clean import silver_columns
from cardwatch.plans.inputs import ALERTS, BRONZE, MESSAGES, VERDICTS, load, load_stream
from cardwatch.plans.sql_fragments import SILVER_CTE, flag_sql, profile_cte, window_start_sql
from cardwatch.sources.tables import Layout, publish_table, run_folder, run_until_caught_up
from cardwatch.streaming.jobs import settle_stream, settled_alerts


def settle_detection_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold alerts after all logged detection runs, each window by its latest verdict."""
    layout = Layout(run_folder(spark, "settle_detection_runs"))
    run_until_caught_up(settle_stream(load_stream(spark, data_dir, VERDICTS), layout))
    return settled_alerts(spark, layout)


def alert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each logged verdict added, updated, repeated or removed."""
    return verdicts.alert_changes(load(spark, data_dir, VERDICTS))


def weekly_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert statistics per week and month, built from stored daily summaries."""
    layout = Layout(run_folder(spark, "weekly_monthly_stats"))
    summaries = publish_table(periods.daily_summaries(load(spark, data_dir, ALERTS)), layout.table("daily_summaries"))
    return periods.period_stats(summaries)


def masked_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """User windows whose large payments hide one another from the sigma rule."""
    return masking.masked_outliers(silver_columns(load(spark, data_dir, BRONZE), ["event_time", "amount", "user_id"]))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and value types that the captured messages hold."""
    return quality.message_schema_drift(load(spark, data_dir, MESSAGES))


# Reference SQL (DuckDB) stating what each job returns; tests compare them.
SETTLED_ALERTS_SQL = """
SELECT window_start, window_end, user_id, avg_amount, std_amount, max_amount, tx_count, run_id, checkpoint_id
FROM (SELECT *, row_number() OVER (PARTITION BY window_start, user_id ORDER BY entry_id DESC) AS place FROM detection_log)
WHERE place = 1 AND is_anomaly"""

ALERT_CHANGE_FEED_SQL = """
WITH entries AS (
  SELECT *, coalesce(is_anomaly, false) AS alerts, lag(run_id) OVER earlier AS previous_run_id,
         coalesce(lag(is_anomaly) OVER earlier, false) AS alerted,
         row(window_end, avg_amount, std_amount, max_amount, tx_count) AS measures,
         lag(row(window_end, avg_amount, std_amount, max_amount, tx_count)) OVER earlier AS measures_before
  FROM detection_log WINDOW earlier AS (PARTITION BY window_start, user_id ORDER BY entry_id))
SELECT entry_id, run_id, previous_run_id, window_start, user_id,
       CASE WHEN NOT alerted THEN 'added' WHEN NOT alerts THEN 'removed'
            WHEN measures IS NOT DISTINCT FROM measures_before THEN 'repeated' ELSE 'updated' END AS change
FROM entries WHERE alerts OR alerted"""

MASKED_OUTLIERS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()},
judged AS (
  SELECT {window_start_sql("event_time", 300)} AS window_start, user_id, amount,
         count(*) OVER smaller AS n, avg(amount) OVER smaller AS mean, stddev_samp(amount) OVER smaller AS deviation
  FROM silver
  WINDOW smaller AS (PARTITION BY {window_start_sql("event_time", 300)}, user_id ORDER BY amount
                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP)),
found AS (
  SELECT window_start, user_id, count(*) AS outliers, min(amount) AS min_outlier, max(amount) AS max_outlier
  FROM judged WHERE n >= 10 AND amount > mean + 3 * deviation GROUP BY ALL)
SELECT f.*, {flag_sql()} AS in_gold
FROM found f JOIN profile p ON f.window_start = p.window_start AND f.user_id IS NOT DISTINCT FROM p.user_id"""
