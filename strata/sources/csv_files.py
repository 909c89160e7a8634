"""Delivered CSV files read straight from storage.

A delivery is a folder tree ``<root>/<batch>/source_crm/cust_info.csv`` and so on.
Spark's CSV reader splits every line at commas with quoting turned off, skips each
file's header and empty lines, and keeps any line with the wrong number of fields in
``_corrupt_record``. The fields then pass the same typed checks as delivered lines
(``strata.sources.landing``): good rows are typed, bad lines keep their text and a
reason. Large files are split across tasks by the reader itself.

The reader reports the file of every line but not its line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.schemas import struct
from strata.sources.landing import FIELD_COUNT, SOURCES, Source, typed_fields

_CORRUPT = "_corrupt_record"


def _text_schema(source: Source):
    return struct(", ".join(f"{name} string" for name, _ in source.fields) + f", {_CORRUPT} string")


def _line(source: Source) -> Column:
    """The line's text: as delivered when malformed, else its fields joined again."""
    joined = F.concat_ws(",", *[F.coalesce(F.col(n), F.lit("")) for n, _ in source.fields])
    return F.coalesce(F.col(_CORRUPT), joined)


def read_files(spark: SparkSession, pattern: str, source: Source) -> DataFrame:
    """Every data line of the files matching ``pattern``, parsed as ``source``.

    Columns: file_path, line, field_count, reason (NULL for a good line) and the
    typed fields of the source's table.
    """
    raw = (
        spark.read.schema(_text_schema(source))
        .option("header", True)
        .option("sep", ",")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(pattern)
    )
    texts = [F.col(n) for n, _ in source.fields]
    values, field_reason = typed_fields(texts, source)
    line = _line(source)
    reason = F.when(F.col(_CORRUPT).isNotNull(), F.lit(FIELD_COUNT)).otherwise(field_reason)
    return raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        line.alias("line"),
        F.size(F.split(line, ",", -1)).alias("field_count"),
        reason.alias("reason"),
        *values,
    )


def source_pattern(root: str, source: Source, batch: str = "*") -> str:
    """Glob of one source's files under a delivery root (every batch by default)."""
    return f"{root.rstrip('/')}/{batch}{source.suffix}"


def good_rows(spark: SparkSession, root: str, source: Source, batch: str = "*") -> DataFrame:
    """Typed good rows of one source's delivered files, with the file they came from."""
    names = [n for n, _ in source.fields]
    parsed = read_files(spark, source_pattern(root, source, batch), source)
    return parsed.where(F.col("reason").isNull()).select("file_path", *names)


def files_summary(spark: SparkSession, root: str, batch: str = "*") -> DataFrame:
    """Per delivered file: its source table and its numbers of good and bad lines."""
    frames = []
    for table, source in SOURCES.items():
        parsed = read_files(spark, source_pattern(root, source, batch), source)
        frames.append(
            parsed.groupBy("file_path").agg(
                F.lit(table).alias("source_table"),
                F.count(F.when(F.col("reason").isNull(), 1)).alias("good_lines"),
                F.count(F.when(F.col("reason").isNotNull(), 1)).alias("bad_lines"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
