"""Row versions: the latest row per key and derived validity periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WINNER = "__winner"


def _micros_ntz(c: Column) -> Column:
    """Microseconds from 1970-01-01 of a timestamp without time zone, zone-free."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def _descending_rank(c: Column, dtype: T.DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, T.DateType):
        return -F.unix_date(c)
    if isinstance(dtype, T.TimestampNTZType):
        return -_micros_ntz(c)
    if isinstance(dtype, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(dtype, T.NumericType):
        return -c
    raise TypeError(f"cannot rank {dtype.simpleString()} values newest first")


def latest_per_key(
    df: DataFrame,
    key: str,
    newest_by: str,
    ties: Sequence[str] = (),
    drop_null_keys: bool = True,
) -> DataFrame:
    """Keep one row per ``key``: the one with the greatest ``newest_by``.

    A NULL ``newest_by`` counts as oldest. Rows tied on it are ordered by ``ties`` and
    then by every other column, ascending with NULL first, and the first wins, so the
    winner does not depend on partitioning or arrival order.

    This is a grouped ``min`` over a struct rather than a ranking window: Spark
    combines rows map-side before the shuffle, so a key held by a large share of the
    rows is reduced in every task instead of being sorted in one.
    """
    source = df.where(F.col(key).isNotNull()) if drop_null_keys else df
    best = source.groupBy(key).agg(F.min(newest_first(df, key, newest_by, ties)).alias(_WINNER))
    return unpack_winner(best, df.columns, key)


def newest_first(df: DataFrame, key: str, newest_by: str, ties: Sequence[str] = ()) -> Column:
    """A struct of the row whose ascending order puts the newest row first.

    The smallest such struct per key is the row ``latest_per_key`` keeps; any
    grouped ``min`` over it (batch or streaming) picks the same winner.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    rest = [c for c in df.columns if c not in (key, newest_by, *ties)]
    return F.struct(
        F.col(newest_by).isNull().alias("__undated"),
        _descending_rank(F.col(newest_by), types[newest_by]).alias("__rank"),
        *[F.col(c) for c in ties],
        *[F.col(c) for c in rest],
        F.col(newest_by),
    )


def unpack_winner(best: DataFrame, columns: Sequence[str], key: str, winner: str = _WINNER) -> DataFrame:
    """The row columns of a ``newest_first`` struct column, in ``columns`` order."""
    return best.select(*[
        F.col(key) if c == key else F.col(f"{winner}.{c}").alias(c) for c in columns
    ])


#: A version group with at least this many rows is cut into ranges of its start time.
DEFAULT_HOT_GROUP_ROWS = 1_000_000
#: The largest groups, up to this many, are cut into ranges. Any other group holds less than
#: a thousandth of the rows.
MAX_HOT_GROUPS = 1_000
RANGES_PER_HOT_GROUP = 64

_GROUP, _RANGE, _NEXT = "__version_group", "__version_range", "__next_range_start"


def with_validity_end(
    df: DataFrame,
    group: Column,
    start: str,
    order: Sequence[str],
    end_name: str,
    hot_rows: int = DEFAULT_HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``end_name``: the day before the next version's start within ``group``.

    Versions are ordered by the columns ``order`` (ascending, NULL first; it must
    begin with ``start``); the last version of a group gets NULL, meaning it is
    current. Any end date the source supplies is ignored.

    Groups are counted first. A group with ``hot_rows`` or more versions is cut
    into ranges of its start time at approximate quantiles, each range is ordered
    in its own task, and the last version of a range takes the first start of the
    next range. Without hot groups this is one window partitioned by group.
    """
    keyed = df.withColumn(_GROUP, group)
    hot = (
        keyed.groupBy(_GROUP)
        .count()
        .where(F.col("count") >= hot_rows)
        .orderBy(F.col("count").desc(), F.col(_GROUP).asc_nulls_first())
        .limit(MAX_HOT_GROUPS)
        .collect()
    )
    if not hot:
        sort = [F.col(c).asc_nulls_first() for c in order]
        next_start = F.lead(F.col(start)).over(Window.partitionBy(_GROUP).orderBy(*sort))
        return keyed.withColumn(end_name, F.date_sub(next_start.cast("date"), 1)).drop(_GROUP)
    return _validity_end_in_ranges(keyed, hot, start, order, end_name).drop(_GROUP)


def _position(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.TimestampNTZType):
        return _micros_ntz(c).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    return c.cast("double")


def _validity_end_in_ranges(
    keyed: DataFrame, hot: list, start: str, order: Sequence[str], end_name: str
) -> DataFrame:
    spark = keyed.sparkSession
    group_type = keyed.schema[_GROUP].dataType
    position = _position(F.col(start), keyed.schema[start].dataType)
    hot_keys = spark.createDataFrame([(r[0],) for r in hot], T.StructType([T.StructField("__hot", group_type)]))
    probes = [i / RANGES_PER_HOT_GROUP for i in range(1, RANGES_PER_HOT_GROUP)]
    # One row per hot group (a bounded number) with its sorted, distinct split points.
    splits = (
        keyed.join(F.broadcast(hot_keys), F.col(_GROUP).eqNullSafe(F.col("__hot")), "left_semi")
        .groupBy(F.col(_GROUP).alias("__split_group"))
        .agg(F.array_sort(F.array_distinct(F.percentile_approx(position, probes, 10_000))).alias("__splits"))
    )
    ranged = keyed.join(F.broadcast(splits), F.col(_GROUP).eqNullSafe(F.col("__split_group")), "left")
    below = F.filter(F.col("__splits"), lambda p: p < position)
    ranged = ranged.withColumn(
        _RANGE, F.when(F.col("__splits").isNull(), F.lit(0)).otherwise(F.size(below))
    ).drop("__splits", "__split_group")

    sort = [F.col(c).asc_nulls_first() for c in order]
    in_range = F.lead(F.struct(F.col(start).alias("s"))).over(Window.partitionBy(_GROUP, _RANGE).orderBy(*sort))
    # The first start of every range of a hot group, then the first start of the range after it.
    first_rows = (
        ranged.join(F.broadcast(hot_keys), F.col(_GROUP).eqNullSafe(F.col("__hot")), "left_semi")
        .groupBy(F.col(_GROUP).alias("__first_group"), F.col(_RANGE).alias("__first_range"))
        .agg(F.min(F.struct(*[F.col(c) for c in order], F.col(start).alias("__s"))).alias("__first"))
    )
    next_first = first_rows.select(
        "__first_group",
        "__first_range",
        F.lead(F.struct(F.col("__first.__s").alias("s"))).over(
            Window.partitionBy("__first_group").orderBy("__first_range")
        ).alias(_NEXT),
    )
    joined = ranged.withColumn("__in_range", in_range).join(
        F.broadcast(next_first),
        F.col(_GROUP).eqNullSafe(F.col("__first_group")) & (F.col(_RANGE) == F.col("__first_range")),
        "left",
    )
    following = F.coalesce(F.col("__in_range"), F.col(_NEXT))["s"]
    return joined.withColumn(end_name, F.date_sub(following.cast("date"), 1)).drop(
        "__in_range", _NEXT, _RANGE, "__first_group", "__first_range"
    )


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Versions that are still open: those with no end date."""
    return df.where(F.col(end).isNull())
