"""Tables stored as folders, single parses, published views and alert latency."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from cardwatch.operators import clean, evaluation
from cardwatch.plans import dashboard
from cardwatch.plans.inputs import ALERTS, BRONZE, load


def test_recall_is_null_without_labels(spark, sf0001):
    bronze = load(spark, sf0001, BRONZE).withColumn("is_injected_anomaly", F.lit(False))
    rows = evaluation.rule_threshold_grid(clean.silver(bronze)).collect()
    assert rows and all(r["recall"] is None for r in rows)


def test_published_views_account_for_every_alert(spark, sf0001):
    n = load(spark, sf0001, ALERTS).count()
    for _ in range(2):
        rows = dashboard.publish_dashboard(spark, sf0001).collect()
        assert {r["view_name"] for r in rows} == {"alert_listing", "alerts_over_time", "top_users", "alert_details"}
        assert all(r["alert_count"] == n for r in rows)
        assert {r["view_name"]: r["row_count"] for r in rows}["alert_listing"] == n


def _message(number: int, at: datetime, arrived: datetime, amount: float) -> tuple:
    body = (
        f'{{"transactionId":"t{number}","userId":"u","amount":{amount},"currency":"CHF",'
        f'"timestamp":"{at.isoformat()}+00:00"}}'
    )
    return number, 0, arrived, bytearray(body, "utf-8")
