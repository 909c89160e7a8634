"""Reading corpus tables and cutting lineage for the operators of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.session import work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so losing an executor does not lose them, and
    plans of iterative operators stay short.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below the shared working folder that no other run uses."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
