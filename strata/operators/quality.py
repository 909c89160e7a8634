"""Data-quality checks and profiles.

A check returns the offending rows or values as a DataFrame; an empty result means
the data passes. Profiles return value counts for a person or a report to judge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import is_padded
from strata.operators.joins import lookup_join
from strata.session import work_dir

#: Row hashes that one task counts when repeated rows are searched.
HASHES_PER_TASK = 500_000


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_keys(df: DataFrame, key: str, *, include_null: bool = False) -> DataFrame:
    """Key values held by more than one row, with ``row_count``.

    NULL is one value. With ``include_null`` a NULL key is reported even when only
    one row has it, as a missing primary key.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    bad = F.col("row_count") > 1
    if include_null:
        bad = bad | F.col(key).isNull()
    return counts.where(bad)


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows that occur more than once as exact copies, with ``row_count``.

    Hashes of the rows are counted first, in tasks of a bounded size, and only rows whose
    hash repeats are then compared whole. Their copies are counted in every task before the
    shuffle, so even a row repeated a huge number of times moves only one partial count per task.
    """
    work_dir(df.sparkSession)
    row_hash = F.xxhash64(*df.columns)
    tasks = df.count() // HASHES_PER_TASK + 1
    repeated = (
        df.select(row_hash.alias("__repeated"))
        .repartition(tasks, "__repeated")
        .groupBy("__repeated")
        .count()
        .where("count > 1")
        .select("__repeated")
        .checkpoint()
    )
    candidates = lookup_join(df, repeated, row_hash, F.col("__repeated"), "left_semi")
    return candidates.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")


def conflicting_values(df: DataFrame, key: Column, columns: Sequence[str]) -> DataFrame:
    """Keys whose rows disagree on ``columns``: key_value (smallest spelling),
    row_count and distinct_values (NULL counts as a value)."""
    return (
        df.groupBy(key.alias("__key"))
        .agg(
            F.min(df.columns[0]).alias("key_value"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in columns])).alias("distinct_values"),
        )
        .where("distinct_values > 1")
        .drop("__key")
    )


def value_counts(df: DataFrame, column: str, where: Column | None = None) -> DataFrame:
    """Distinct values of ``column`` (NULL included) with ``row_count``."""
    src = df if where is None else df.where(where)
    return src.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))


def labelled_value_counts(
    items: Sequence[tuple[str, DataFrame, str]],
    label: str = "table_name",
    where=None,
    as_text: bool = True,
) -> DataFrame:
    """``value_counts`` of several (label, frame, column) triples, stacked.

    ``where`` maps a column to an optional filter. Output columns are ``label``,
    ``column_name``, ``value`` and ``row_count``.
    """
    frames = []
    for name, df, column in items:
        cond = where(F.col(column)) if where else None
        counts = value_counts(df, column, cond)
        value = F.col("value").cast("string") if as_text else F.col("value")
        frames.append(
            counts.select(
                F.lit(name).alias(label),
                F.lit(column).alias("column_name"),
                value.alias("value"),
                "row_count",
            )
        )
    return union_all(frames)


def padded_values(items: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Values that start or end with a space, per (table, frame, column)."""
    return labelled_value_counts(items, where=lambda c: c.isNotNull() & is_padded(c))


def long_values(table_name: str, df: DataFrame, max_length: int) -> DataFrame | None:
    """Text values longer than ``max_length`` characters, for every string column."""
    frames = []
    for field in df.schema.fields:
        if not isinstance(field.dataType, T.StringType):
            continue
        c = F.col(field.name)
        frames.append(
            df.where(F.length(c) > max_length)
            .groupBy(c.alias("value"))
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                "value",
                F.length("value").alias("length"),
                "row_count",
            )
        )
    return union_all(frames) if frames else None


def key_range(df: DataFrame, key: str, label: str) -> DataFrame:
    """Whether ``key`` runs exactly 1..N: one row with counts, bounds and ``ok``."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col(key)).alias("distinct_keys"),
        F.min(key).cast("bigint").alias("min_key"),
        F.max(key).cast("bigint").alias("max_key"),
    ).select(
        F.lit(label).alias("dimension"),
        "row_count",
        "distinct_keys",
        "min_key",
        "max_key",
        F.when(F.col("row_count") == 0, F.lit(True))
        .otherwise(
            (F.col("min_key") == 1)
            & (F.col("max_key") == F.col("row_count"))
            & (F.col("distinct_keys") == F.col("row_count"))
        )
        .alias("ok"),
    )


def count_rows(name: str, df: DataFrame, label: str = "check_name", value: str = "violations") -> DataFrame:
    """One row: ``label`` = ``name`` and ``value`` = the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias(value)).select(
        F.lit(name).alias(label), value
    )
