"""Small helpers shared by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Equal as multisets of rows, columns matched by name."""
    b = b.select(*a.columns)
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rounded(df: DataFrame, places: int = 6) -> DataFrame:
    """Round double columns so float summation order does not matter."""
    return df.select(
        *[F.round(c, places).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes]
    )
