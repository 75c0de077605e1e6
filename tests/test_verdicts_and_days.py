"""Settled verdicts, period statistics, hidden outliers, schema drift and tables stored by day."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from cardwatch.operators import masking, verdicts
from cardwatch.operators.clean import silver_from_messages
from cardwatch.operators.detect import detect
from cardwatch.operators.reports import with_event_date
from cardwatch.plans import verdicts as jobs
from cardwatch.plans.inputs import ALERTS, MESSAGES, load
from tests.helpers import rounded, same_rows


def test_changes_add_up_to_the_settled_alerts(spark, sf001):
    balance = F.count_if(F.col("change") == "added") - F.count_if(F.col("change") == "removed")
    windows = jobs.alert_change_feed(spark, sf001).groupBy(*verdicts.USER_WINDOW).agg(balance.alias("balance"))
    assert windows.where("balance not in (0, 1)").isEmpty()
    assert same_rows(
        windows.where("balance = 1").select(*verdicts.USER_WINDOW), jobs.settle_detection_runs(spark, sf001).select(*verdicts.USER_WINDOW)
    )


def test_period_statistics_count_each_user_once(spark, sf001):
    alerts = with_event_date(load(spark, sf001, ALERTS))
    found = jobs.weekly_monthly_stats(spark, sf001)
    for period in ("week", "month"):
        exact = alerts.groupBy(F.trunc("event_date", period).alias("period_start")).agg(
            F.count("*").alias("anomaly_count"), F.countDistinct("user_id").alias("users"),
            F.avg("max_amount").alias("avg_anomaly_amount"), F.max("max_amount").alias("max_anomaly_amount"),
        )
        own = found.where(F.col("period") == period).drop("period")
        assert same_rows(rounded(own.drop("users_with_anomalies")), rounded(exact.drop("users")))
        for row in own.join(exact.select("period_start", "users"), "period_start").collect():
            assert abs(row["users_with_anomalies"] - row["users"]) <= (0.05 * row["users"] if row["users"] >= 100 else 0)


def test_equal_outliers_do_not_hide_each_other(spark):
    # Payments made up for this test: two of 900 among ten small ones, and the same with a third user's null id.
    rows = [(user, float(a)) for user in ("u", None) for a in [10, 11, 12, 10, 11, 12, 10, 11, 12, 13, 900, 900]] + [("few", 1.0), ("few", 1500.0)]
    silver = spark.createDataFrame(rows, "user_id string, amount double").withColumn("event_time", F.lit("2026-03-01T00:01:00Z").cast("timestamp"))
    found = masking.masked_outliers(silver).select("user_id", "outliers", "min_outlier", "max_outlier", "in_gold").collect()
    assert sorted(map(tuple, found), key=str) == sorted([("u", 2, 900.0, 900.0, False), (None, 2, 900.0, 900.0, False)], key=str)


def kind_of(value) -> str:
    names = {bool: "boolean", int: "number", float: "number", str: "string", dict: "object", list: "array", type(None): "null"}
    return names[type(value)]


def test_schema_drift_equals_a_plain_reading_of_the_bodies(spark, sf001):
    expected = defaultdict(list)
    for row in load(spark, sf001, MESSAGES).select("enqueued_time", "body").collect():
        try:
            message = json.loads(row["body"] or b"")
        except ValueError:
            continue
        if isinstance(message, dict):
            for key, value in message.items():
                expected[key, kind_of(value)].append(row["enqueued_time"])
    found = {(r["json_key"], r["value_type"]): (r["messages"], r["first_seen"], r["last_seen"]) for r in jobs.message_schema_drift(spark, sf001).collect()}
    assert found == {k: (len(v), min(v), max(v)) for k, v in expected.items()}


@pytest.fixture()
def halves(spark, sf0001):
    messages = load(spark, sf0001, MESSAGES)
    early = F.col("enqueued_time") < F.lit("2026-03-25T12:00:00Z").cast("timestamp")
    return messages, messages.where(early), messages.where(~early)
