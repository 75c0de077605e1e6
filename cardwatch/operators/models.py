"""Learned anomaly scores, trained on earlier days and applied to every row.

Both models are Spark ML pipelines (string indexing, one-hot encoding,
vector assembly, logistic regression), so training and scoring run as
distributed jobs over the silver features.  The producer's injected-anomaly
label is the target; rows with a null label are scored but never trained on.

Feature tables are checkpointed to the session's checkpoint directory
before fitting: every pipeline stage scans them again, and the checkpoint
both saves recomputing the deduplication and cuts a lineage that a lost
executor would otherwise replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.config import DEFAULT_DETECTION
from cardwatch.functions.time import time_bucket

CATEGORICAL_FEATURES = ["channel", "country"]


def _log(c: str) -> F.Column:
    return F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))


def _pipeline(numeric: list[str], categorical: list[str]) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical], outputCols=[f"{c}_vec" for c in categorical], handleInvalid="keep"
    )
    assembler = VectorAssembler(
        inputCols=numeric + [f"{c}_vec" for c in categorical], outputCol="features", handleInvalid="keep"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40, regParam=1e-4, tol=1e-6)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def _score() -> F.Column:
    """Probability of the positive class."""
    return vector_to_array(F.col("probability")).getItem(1)


def transaction_features(silver: DataFrame, window: str = DEFAULT_DETECTION.window) -> DataFrame:
    """Per transaction: its amount, channel, country and its window's context.

    The window context (count, mean and max of the user's window) comes from
    a grouped aggregate joined back on (window, user), null users matched
    null-safe; the aggregate is one row per window.
    """
    rows = silver.withColumn("_ws", time_bucket("event_time", window).getField("start"))
    ctx = rows.groupBy(F.col("_ws").alias("_cws"), F.col("user_id").alias("_cuid")).agg(
        F.count(F.lit(1)).alias("w_count"), F.avg("amount").alias("w_avg"), F.max("amount").alias("w_max")
    )
    joined = rows.join(ctx, (rows["_ws"] == ctx["_cws"]) & rows["user_id"].eqNullSafe(ctx["_cuid"]), "left")
    return joined.select(
        "transaction_id",
        "event_time",
        "channel",
        "country",
        F.col("is_injected_anomaly"),
        _log("amount").alias("log_amount"),
        (_log("amount") * _log("amount")).alias("log_amount_sq"),
        F.log1p(F.col("w_count").cast("double")).alias("log_w_count"),
        (_log("amount") - _log("w_avg")).alias("log_amount_over_avg"),
        (F.col("amount") >= F.col("w_max")).cast("double").alias("is_window_max"),
    )


TRANSACTION_NUMERIC = ["log_amount", "log_amount_sq", "log_w_count", "log_amount_over_avg", "is_window_max"]


def _fit(train: DataFrame, numeric: list[str]) -> PipelineModel:
    return _pipeline(numeric, CATEGORICAL_FEATURES).fit(train)


def transaction_anomaly_scores(silver: DataFrame, train_before: dt.datetime) -> DataFrame:
    """Score every silver transaction; train on labelled rows before ``train_before``."""
    feats = transaction_features(silver).withColumn("label", F.col("is_injected_anomaly").cast("double"))
    feats = feats.checkpoint()
    train = feats.where(F.col("label").isNotNull() & (F.col("event_time") < F.lit(train_before)))
    model = _fit(train, TRANSACTION_NUMERIC)
    scored = model.transform(feats)
    return scored.select("transaction_id", _score().alias("score"))


def window_features(silver: DataFrame, window: str = DEFAULT_DETECTION.window) -> DataFrame:
    """Per user window: its statistics and the channel and country of its largest payment."""
    agg = silver.groupBy(time_bucket("event_time", window).alias("window"), F.col("user_id")).agg(
        F.avg("amount").alias("avg_amount"),
        F.stddev_samp("amount").alias("std_amount"),
        F.max("amount").alias("max_amount"),
        F.count(F.lit(1)).alias("tx_count"),
        F.max(F.struct("amount", "channel", "country")).alias("_top"),
        F.max(F.coalesce(F.col("is_injected_anomaly"), F.lit(False))).alias("labelled"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        "user_id",
        "labelled",
        F.col("_top.channel").alias("channel"),
        F.col("_top.country").alias("country"),
        _log("max_amount").alias("log_max"),
        _log("avg_amount").alias("log_avg"),
        (_log("max_amount") - _log("avg_amount")).alias("log_max_over_avg"),
        F.coalesce(F.col("std_amount") / F.col("avg_amount"), F.lit(0.0)).alias("cv"),
        F.log1p(F.col("tx_count").cast("double")).alias("log_count"),
    )


WINDOW_NUMERIC = ["log_max", "log_avg", "log_max_over_avg", "cv", "log_count"]


def window_anomaly_scores(silver: DataFrame, train_before: dt.datetime) -> DataFrame:
    """Score every user window; train on windows starting before ``train_before``."""
    feats = window_features(silver).withColumn("label", F.col("labelled").cast("double")).checkpoint()
    model = _fit(feats.where(F.col("window_start") < F.lit(train_before)), WINDOW_NUMERIC)
    scored = model.transform(feats)
    return scored.select("window_start", "user_id", _score().alias("score"))
