"""Gap-free surrogate keys without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import work_dir


def with_surrogate_key(df: DataFrame, name: str, order: Sequence[Column], stats: dict | None = None) -> DataFrame:
    """Number the rows 1..N in ``order`` and put the number in ``name`` (bigint).

    The rows are partitioned by ranges of the whole ``order``, so a frequent or missing
    first value is split by the later ones. The sorted rows are checkpointed to the shared
    folder, which fixes each partition's rows and their order: a row's number is its
    position in its partition plus the sizes of the partitions before it. The driver only
    handles one count per partition. Rows that ``order`` leaves tied must be
    interchangeable. The row count is stored in ``stats["rows"]`` when a dict is given.
    """
    work_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    with_id = ordered.withColumn("__row_id", F.monotonically_increasing_id())
    part = F.shiftright("__row_id", 33)
    position = F.col("__row_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = {r.part: r["count"] for r in with_id.groupBy(part.alias("part")).count().collect()}
    before = list(accumulate((sizes.get(p, 0) for p in range(max(sizes, default=-1) + 1)), initial=0))
    if stats is not None:
        stats["rows"] = before[-1]
    offset = F.get(F.array(*[F.lit(rows).cast("bigint") for rows in before]), part.cast("int"))
    return with_id.withColumn(name, offset + position + 1).drop("__row_id")
