"""Top-N selection per key and global top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc


def top_n_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in ``ordinal``.

    Spark plans the filter as a window group limit before the shuffle, so each task shuffles at most ``n`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("ordinal", row_number).where(f"ordinal <= {n}")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[str | Column]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row in the given order."""
    return top_n_per_key(df, keys, order, 1).drop("ordinal")


def top_k(df: DataFrame, k: int, measure: str | Column, tie_breaker: str) -> DataFrame:
    """Return the ``k`` rows with the highest ``measure``, breaking ties by ``tie_breaker`` ascending, nulls first."""
    return df.orderBy(desc(measure), tie_breaker).limit(k)
