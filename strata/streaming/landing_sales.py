"""Continuous ingest of delivered sales files into cleaned silver sales rows.

Delivered lines arrive as Parquet files of ``(file_name, line_no, line)`` rows, in
any order and grouping. Each micro-batch parses the sales lines by position, cleans
the good ones with the silver sales rules and writes them to the streaming silver
table; bad lines go to the streaming quarantine. Lines are keyed by file and line
number, so the result does not depend on how the files were grouped into batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.silver import silver_sales
from strata.schemas import LANDING_LINES, struct
from strata.sources import landing
from strata.streaming.sinks import read_batches, write_batch

SALES = landing.SOURCES["crm_sales_details"]
OUTPUT_COLUMNS = [
    "file_name", "line_no", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt",
    "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "field_count", "reason"]


def clean_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(cleaned good rows keyed by file and line, bad lines) of delivered sales lines."""
    parsed = landing.parse(lines, SALES)
    good = parsed.where(F.col("reason").isNull())
    cleaned = silver_sales(good, keep=("file_name", "line_no")).select(*OUTPUT_COLUMNS)
    bad = parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
    return cleaned, bad


def start(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest stream from Parquet files under ``source``.

    Output goes to ``<root>/silver_sales``, bad lines to ``<root>/quarantine`` and
    progress to ``<root>/checkpoint``. Returns the ``StreamingQuery``.
    """
    reader = spark.readStream.schema(struct(LANDING_LINES))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source).where(F.col("file_name").endswith(SALES.suffix))

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes; keep it for the second instead of reading it again.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            cleaned, bad = clean_sales_lines(batch)
            write_batch(cleaned, f"{root}/silver_sales", batch_id)
            write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """The streaming silver sales table: one row per good line ingested so far."""
    schema = struct(
        "file_name string, line_no bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
        "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    )
    return read_batches(spark, f"{root}/silver_sales", schema).select(*OUTPUT_COLUMNS)


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    schema = struct("file_name string, line_no bigint, line string, field_count int, reason string")
    return read_batches(spark, f"{root}/quarantine", schema).select(*QUARANTINE_COLUMNS)
