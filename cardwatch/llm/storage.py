"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.sources.tables import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back, which cuts its lineage."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
