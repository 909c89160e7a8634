"""Summaries and rankings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sum_or_null(c: str, alias: str | None = None) -> Column:
    """Sum of the non-NULL values as bigint, NULL when there are none."""
    return F.sum(F.col(c).cast("bigint")).alias(alias or f"total_{c}")


def sum_or_zero(c: str, alias: str | None = None) -> Column:
    """Sum of the non-NULL values as bigint, 0 when there are none."""
    return F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0).cast("bigint")).alias(
        alias or f"total_{c}"
    )


def distinct_count(c: str, alias: str) -> Column:
    """Number of distinct non-NULL values."""
    return F.count_distinct(F.col(c)).alias(alias)


def line_count(alias: str = "order_lines") -> Column:
    return F.count(F.lit(1)).alias(alias)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered 1..k in ``rank``.

    Each task keeps only its own best ``k`` rows before they are merged, so at most
    ``k`` rows per task move; ``order`` should be total so the result is stable.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
