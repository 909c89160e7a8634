"""Idempotent micro-batch sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BATCH_COLUMN = "batch_id"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id:012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every micro-batch written under ``root``, with its ``batch_id``."""
    full = schema.add(BATCH_COLUMN, "long") if BATCH_COLUMN not in schema.fieldNames() else schema
    return spark.read.schema(full).option("basePath", root).parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}=*")
