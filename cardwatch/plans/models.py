"""Learned anomaly scores over silver built from bronze."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import clean
from cardwatch.operators import models as learn
from cardwatch.plans.inputs import BRONZE, load

# Training uses days before this instant; later days judge the model.
TRAIN_BEFORE = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def window_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user window for injected anomalies."""
    return learn.window_anomaly_scores(clean.silver(load(spark, data_dir, BRONZE)), TRAIN_BEFORE)


def transaction_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every silver transaction for injected anomalies."""
    return learn.transaction_anomaly_scores(clean.silver(load(spark, data_dir, BRONZE)), TRAIN_BEFORE)
