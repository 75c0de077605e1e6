"""Reports over the stored gold alerts (``alert_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import reports, sketches
from cardwatch.plans.inputs import ALERTS, load
from cardwatch.plans.publish import publish_views, view_counts
from cardwatch.schema import DAILY_STATS_COLUMNS
from cardwatch.plans.sql_fragments import FLAT_ALERTS_CTE, utc_date_sql
from cardwatch.sources.tables import Layout, publish_table, run_folder

# The shared corporate account an analyst looks up most often.
LOOKUP_USER = "user9990000001"


def _alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ALERTS)


def alert_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert row, window flattened."""
    return reports.alert_listing(_alerts(spark, data_dir))


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per window start."""
    return reports.alerts_over_time(_alerts(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per user, most first."""
    return reports.top_users(_alerts(spark, data_dir))


def alert_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard detail table."""
    return reports.alert_details(_alerts(spark, data_dir))


def alert_event_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored alerts tagged with the UTC day of window start."""
    return reports.with_event_date(_alerts(spark, data_dir))


def publish_daily_stats(spark: SparkSession, data_dir: str, layout: Layout | None = None) -> DataFrame:
    """Replace the daily statistics table of ``layout`` with a fresh rollup and return it."""
    layout = layout or Layout(run_folder(spark, "publish_daily_stats"))
    return publish_table(reports.daily_stats(_alerts(spark, data_dir)), layout.daily_stats).select(*DAILY_STATS_COLUMNS).orderBy("event_date")


def alerts_per_user_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per user per UTC day."""
    return reports.alerts_per_user_per_day(_alerts(spark, data_dir))


def hourly_alert_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows per UTC hour."""
    return reports.hourly_alert_trend(_alerts(spark, data_dir))


def repeated_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert windows stored more than once."""
    return reports.repeated_alert_rows(_alerts(spark, data_dir))


def distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert listing without exact repeats."""
    return reports.distinct_alerts(_alerts(spark, data_dir))


def user_alert_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last alerted window per user."""
    return reports.user_alert_span(_alerts(spark, data_dir))


def user_alert_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored alert of the corporate account, newest first."""
    return reports.user_alert_lookup(_alerts(spark, data_dir), LOOKUP_USER)


def approx_users_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct alerted users per UTC day."""
    return sketches.approx_users_per_day(_alerts(spark, data_dir))


def approx_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users holding at least 1% of alert rows."""
    return sketches.heavy_hitters(_alerts(spark, data_dir), "user_id", 0.01)


# Reference SQL (DuckDB) stating what each job returns; tests compare them.
ALERT_LISTING_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT * FROM alerts"""

ALERTS_OVER_TIME_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT window_start, count(*) AS anomaly_count FROM alerts GROUP BY 1 ORDER BY 1"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS anomaly_count FROM alert_history GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS FIRST"""

ALERT_DETAILS_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT user_id, avg_amount, max_amount, tx_count, window_start, window_end FROM alerts"""

ALERT_EVENT_DATES_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT *, {utc_date_sql("window_start")} AS event_date FROM alerts"""

DAILY_STATS_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT {utc_date_sql("window_start")} AS event_date, count(*) AS anomaly_count,
       count(DISTINCT user_id) AS users_with_anomalies, avg(max_amount) AS avg_anomaly_amount,
       max(max_amount) AS max_anomaly_amount
FROM alerts GROUP BY 1 ORDER BY 1"""

ALERTS_PER_USER_PER_DAY_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT {utc_date_sql("window_start")} AS event_date, user_id, count(*) AS anomaly_count,
       max(max_amount) AS max_anomaly_amount
FROM alerts GROUP BY 1, 2"""

HOURLY_ALERT_TREND_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT to_timestamp(epoch_us(window_start) // 3600000000 * 3600) AS hour_start, count(*) AS anomaly_count,
       count(DISTINCT user_id) AS users
FROM alerts GROUP BY 1 ORDER BY 1"""

REPEATED_ALERT_ROWS_SQL = f"""
WITH {FLAT_ALERTS_CTE},
variants AS (
  SELECT window_start, user_id, count(*) AS n FROM alerts
  GROUP BY window_start, window_end, user_id, avg_amount, std_amount, max_amount, tx_count, is_anomaly)
SELECT window_start, user_id, sum(n)::BIGINT AS copies, count(*) = 1 AS identical
FROM variants GROUP BY window_start, user_id HAVING sum(n) >= 2"""

DISTINCT_ALERTS_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT DISTINCT * FROM alerts"""

USER_ALERT_SPAN_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT user_id, min(window_start) AS first_window_start, max(window_start) AS last_window_start,
       count(DISTINCT window_start) AS alert_windows, max(max_amount) AS max_anomaly_amount
FROM alerts GROUP BY 1"""

USER_ALERT_LOOKUP_SQL = f"""
WITH {FLAT_ALERTS_CTE}
SELECT window_start, window_end, avg_amount, std_amount, max_amount, tx_count
FROM alerts WHERE user_id = '{LOOKUP_USER}' ORDER BY window_start DESC"""


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all four dashboard views from one state of the alerts, and count what each holds."""
    return view_counts(publish_views(_alerts(spark, data_dir), Layout(run_folder(spark, "dashboard"))))
