"""Detection jobs over silver built from bronze, and their evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.config import DEFAULT_DETECTION, DetectionRules
from cardwatch.operators import clean, detect, evaluation, reports
from cardwatch.plans.inputs import BRONZE, load
from cardwatch.schema import ALERT_COLUMNS
from cardwatch.plans.sql_fragments import (
    ALERT_COLUMNS_SQL,
    BRONZE_COLUMNS_SQL,
    SILVER_CTE,
    flag_sql,
    profile_cte,
    utc_date_sql,
    window_start_sql,
)
from cardwatch.sources.tables import Layout, overwrite_table, publish_table, read_table, run_folder

# Changed parameters of the what-if detection run.
WHAT_IF_RULES = DetectionRules(window="15 minutes", k=4.0, limit=3000.0)


# Columns of silver that detection reads.
DETECTION_COLUMNS = ["event_time", "amount", "user_id"]


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.silver(load(spark, data_dir, BRONZE))


def _detection_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver narrowed to what detection reads, so the dedup shuffle carries 3 columns, not 11."""
    return clean.silver_columns(load(spark, data_dir, BRONZE), DETECTION_COLUMNS)


def _silver_and_alerts(spark: SparkSession, data_dir: str, *columns: str) -> tuple[DataFrame, DataFrame]:
    """Silver, built once and stored for both sides of a drill-down, and its alerts."""
    path = run_folder(spark, "silver")
    silver = _silver(spark, data_dir)
    overwrite_table(silver.select(*columns) if columns else silver, path)
    silver = read_table(spark, path)
    return silver, detect.detect(silver.select(*DETECTION_COLUMNS))


def user_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean amount and count per user per five-minute window of silver."""
    return detect.user_window_stats(_detection_silver(spark, data_dir))


def user_window_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample stddev, max and count per user per five-minute window."""
    return detect.user_window_profile(_detection_silver(spark, data_dir))


def flagged_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user window with its anomaly flag, never null."""
    return detect.flag_anomalies(detect.user_window_profile(_detection_silver(spark, data_dir)))


def anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch detection: windows flagged by either rule."""
    return detect.detect(_detection_silver(spark, data_dir))


def sigma_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows flagged by the sigma rule."""
    return detect.sigma_alerts(_detection_silver(spark, data_dir)).select(*ALERT_COLUMNS)


def absolute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows flagged by the absolute rule."""
    return detect.absolute_alerts(_detection_silver(spark, data_dir)).select(*ALERT_COLUMNS)


def rule_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert windows per rule alone and both."""
    return detect.rule_overlap_counts(_detection_silver(spark, data_dir))


def parameterized_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection with 15-minute windows, four deviations and limit 3000."""
    return detect.detect(_detection_silver(spark, data_dir), WHAT_IF_RULES)


def rebuild_alerts(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Recompute the gold alert table of ``layout`` from silver, replacing its contents."""
    layout = layout or Layout(run_folder(spark, "rebuild_alerts"))
    return publish_table(detect.detect(_detection_silver(spark, data_dir)), layout.gold)


def alert_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transactions inside each alert window."""
    return evaluation.alert_transactions(*_silver_and_alerts(spark, data_dir))


def missed_labelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled silver transactions in no alert window."""
    return evaluation.missed_labelled_transactions(*_silver_and_alerts(spark, data_dir, "transaction_id", *DETECTION_COLUMNS, "is_injected_anomaly"))


def merchant_alert_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: clean transactions, those inside alert windows, and the share."""
    return evaluation.merchant_alert_exposure(*_silver_and_alerts(spark, data_dir, "merchant_id", *DETECTION_COLUMNS))


def daily_stats_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze to daily alert statistics in one batch chain, every window counted."""
    return reports.daily_stats(detect.detect(_detection_silver(spark, data_dir)))


def alert_rate_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active user windows, alerting windows and their share per UTC day."""
    return evaluation.alert_rate_per_day(_detection_silver(spark, data_dir))


def alert_label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule alerts against injected labels: confusion counts."""
    return evaluation.alert_label_confusion(_silver(spark, data_dir))


def rule_threshold_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the rule over a grid of parameters."""
    return evaluation.rule_threshold_grid(_silver(spark, data_dir), DEFAULT_DETECTION.window)


# Reference SQL (DuckDB) stating what each job returns; tests compare them.
USER_WINDOW_STATS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT window_start, window_end, user_id, avg_amount, tx_count FROM profile"""

USER_WINDOW_PROFILE_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {ALERT_COLUMNS_SQL} FROM profile"""

FLAGGED_WINDOWS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {ALERT_COLUMNS_SQL}, {flag_sql()} AS is_anomaly FROM profile"""

ANOMALY_ALERTS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {ALERT_COLUMNS_SQL}, true AS is_anomaly FROM profile WHERE {flag_sql()}"""

SIGMA_ALERTS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {ALERT_COLUMNS_SQL}, true AS is_anomaly FROM profile
WHERE std_amount IS NOT NULL AND max_amount > avg_amount + 3 * std_amount"""

ABSOLUTE_ALERTS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {ALERT_COLUMNS_SQL}, true AS is_anomaly FROM profile WHERE max_amount > 2000"""

RULE_OVERLAP_COUNTS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()},
classes AS (
  SELECT coalesce(max_amount > avg_amount + 3 * std_amount, false) AS s, max_amount > 2000 AS a FROM profile)
SELECT 'sigma_only' AS rule, count(*) FILTER (WHERE s AND NOT a) AS window_count FROM classes
UNION ALL SELECT 'absolute_only', count(*) FILTER (WHERE a AND NOT s) FROM classes
UNION ALL SELECT 'both', count(*) FILTER (WHERE s AND a) FROM classes"""

WHAT_IF_ALERTS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte(900)}
SELECT {ALERT_COLUMNS_SQL}, true AS is_anomaly FROM profile WHERE {flag_sql(4.0, 3000.0)}"""

_ALERT_KEYS_CTE = f"""keys AS (SELECT window_start, user_id FROM profile WHERE {flag_sql()})"""

ALERT_TRANSACTIONS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}, {_ALERT_KEYS_CTE}
SELECT s.* FROM (
  SELECT {BRONZE_COLUMNS_SQL}, {window_start_sql("event_time", 300)} AS window_start FROM silver) s
WHERE EXISTS (SELECT 1 FROM keys k WHERE k.window_start = s.window_start AND k.user_id IS NOT DISTINCT FROM s.user_id)"""

MISSED_LABELLED_TRANSACTIONS_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}, {_ALERT_KEYS_CTE}
SELECT transaction_id, user_id, amount, event_time, window_start FROM (
  SELECT *, {window_start_sql("event_time", 300)} AS window_start FROM silver WHERE is_injected_anomaly) s
WHERE NOT EXISTS (
  SELECT 1 FROM keys k WHERE k.window_start = s.window_start AND k.user_id IS NOT DISTINCT FROM s.user_id)"""

DAILY_STATS_FROM_BRONZE_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {utc_date_sql("window_start")} AS event_date, count(*) AS anomaly_count,
       count(DISTINCT user_id) AS users_with_anomalies, avg(max_amount) AS avg_anomaly_amount,
       max(max_amount) AS max_anomaly_amount
FROM profile WHERE {flag_sql()} GROUP BY 1 ORDER BY 1"""

ALERT_RATE_PER_DAY_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}
SELECT {utc_date_sql("window_start")} AS event_date, count(*) AS windows,
       count(*) FILTER (WHERE {flag_sql()}) AS alert_windows,
       count(*) FILTER (WHERE {flag_sql()}) / count(*) AS alert_rate
FROM profile GROUP BY 1"""

ALERT_LABEL_CONFUSION_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()},
cells AS (SELECT * FROM (VALUES (true, true), (true, false), (false, true), (false, false)) t(alerted, labelled))
SELECT c.alerted, c.labelled, count(p.tx_count) AS windows
FROM cells c LEFT JOIN profile p ON {flag_sql()} = c.alerted AND p.labelled = c.labelled
GROUP BY c.alerted, c.labelled"""

RULE_THRESHOLD_GRID_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()},
grid AS (SELECT k, "limit" FROM (VALUES (2.0), (2.5), (3.0), (3.5), (4.0)) a(k),
                                (VALUES (1000.0), (1500.0), (2000.0), (2500.0), (3000.0)) b("limit")),
scored AS (
  SELECT g.k, g."limit", count(*) FILTER (WHERE coalesce(p.max_amount > p.avg_amount + g.k * p.std_amount, false)
                                          OR p.max_amount > g."limit") AS alerts,
         count(*) FILTER (WHERE (coalesce(p.max_amount > p.avg_amount + g.k * p.std_amount, false)
                                 OR p.max_amount > g."limit") AND p.labelled) AS true_positives
  FROM grid g, profile p GROUP BY g.k, g."limit")
SELECT CAST(k AS DOUBLE) AS k, CAST("limit" AS DOUBLE) AS "limit", alerts, true_positives,
       CASE WHEN alerts > 0 THEN true_positives / alerts END AS precision,
       true_positives / (SELECT count(*) FILTER (WHERE labelled) FROM profile) AS recall
FROM scored"""

MERCHANT_ALERT_EXPOSURE_SQL = f"""
WITH {SILVER_CTE}, {profile_cte()}, {_ALERT_KEYS_CTE},
rows AS (SELECT *, {window_start_sql("event_time", 300)} AS window_start FROM silver)
SELECT merchant_id, count(*) AS transactions, count(k.window_start) AS alert_transactions,
       sum(amount) AS total_amount, count(k.window_start) / count(*) AS alert_share
FROM rows r LEFT JOIN keys k ON k.window_start = r.window_start AND k.user_id IS NOT DISTINCT FROM r.user_id
GROUP BY merchant_id"""

