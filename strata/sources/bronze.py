"""Read bronze tables stored as Parquet, one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import BRONZE, struct


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in struct(ddl).fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``, conformed to its bronze layout if it has one."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, BRONZE[name]) if name in BRONZE else df


def stream_source(folder: str, name: str) -> str:
    """Where a stream finds the files of table ``name`` in ``folder``.

    The table may be a single file or a folder of files. A stream takes a plain path for a
    folder, so the name is given as a pattern, which matches either.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


class BronzeFolder:
    """The six bronze tables of one folder, read lazily and reused."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __call__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]
