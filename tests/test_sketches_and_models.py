"""Approximate queries stay within their error bounds; learned scores rank well."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardwatch.operators import clean, models, reports
from cardwatch.operators.clean import valid_only
from cardwatch.functions.time import utc_date
from cardwatch.plans import dashboard, models as model_jobs, silver as silver_jobs
from cardwatch.plans.inputs import ALERTS, BRONZE, load

SPLIT = dt.datetime(2026, 3, 22)


def test_approx_users_per_day(spark, sf001):
    got = {r.event_date: r for r in dashboard.approx_users_per_day(spark, sf001).collect()}
    want = {r.event_date: r for r in reports.daily_stats(load(spark, sf001, ALERTS)).collect()}
    assert got.keys() == want.keys()
    for day, w in want.items():
        g = got[day]
        assert g.anomaly_count == w.anomaly_count
        if w.users_with_anomalies < 100:
            assert g.users_with_anomalies == w.users_with_anomalies
        else:
            assert abs(g.users_with_anomalies - w.users_with_anomalies) <= 0.05 * w.users_with_anomalies


def test_approx_distinct_ids_per_day(spark, sf001):
    got = {r.event_date: r for r in silver_jobs.approx_distinct_ids_per_day(spark, sf001).collect()}
    valid = valid_only(load(spark, sf001, BRONZE))
    exact = valid.groupBy(utc_date("event_time").alias("d")).agg(
        F.count_distinct("transaction_id").alias("ids"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        assert got[r.d].valid_rows == r.rows
        assert abs(got[r.d].distinct_ids - r.ids) <= 0.03 * r.ids


def test_heavy_hitters_bounds(spark, sf001):
    alerts = load(spark, sf001, ALERTS)
    n = alerts.count()
    exact = {r.user_id: r.c for r in alerts.groupBy("user_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.user_id: r.anomaly_count for r in dashboard.approx_top_users(spark, sf001).collect()}
    for user, c in exact.items():
        if c >= 0.01 * n:
            assert user in got
        if c < 0.005 * n:
            assert user not in got
    for user, c in got.items():
        assert abs(c - exact[user]) <= 0.001 * n


def _auc(df, label):
    ev = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
    return ev.evaluate(df.withColumn("label", F.col(label).cast("double")))


def test_transaction_model_ranks_held_out_days(spark, sf001):
    silver = clean.silver(load(spark, sf001, BRONZE))
    scores = model_jobs.transaction_anomaly_model(spark, sf001)
    assert scores.count() == silver.count()
    held = scores.join(silver, "transaction_id").where(
        F.col("is_injected_anomaly").isNotNull() & (F.col("event_time") >= F.lit(SPLIT))
    )
    assert held.where((F.col("score") < 0) | (F.col("score") > 1)).isEmpty()
    assert _auc(held, "is_injected_anomaly") >= 0.95


def test_window_model_ranks_held_out_days(spark, sf001):
    silver = clean.silver(load(spark, sf001, BRONZE))
    scores = model_jobs.window_anomaly_model(spark, sf001)
    labels = models.window_features(silver).select(
        F.col("window_start").alias("ws"), F.col("user_id").alias("uid"), "labelled"
    )
    held = scores.join(
        labels, (scores.window_start == labels.ws) & scores.user_id.eqNullSafe(labels.uid)
    ).where(F.col("window_start") >= F.lit(SPLIT))
    assert scores.count() == labels.count()
    assert _auc(held, "labelled") >= 0.95
