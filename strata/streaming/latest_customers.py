"""A table of the latest CRM row per customer, kept current from a stream.

The stream groups customer rows by id and keeps, in Spark's state store, the row
that ranks first by the silver customer rule (latest create date, a missing date
oldest, then the fixed tie order). A later row replaces it only if it ranks higher,
so arrival order and grouping do not matter. Each micro-batch merges the customers whose
row changed into the stored table and writes it as the table's next version. A replayed
batch starts from the version before it again, so restarts lose and repeat nothing. Old
versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import decode, trim_spaces
from strata.operators.history import latest_per_key, newest_first, unpack_winner
from strata.plans.silver import CRM_GENDER, CUSTOMER_TIES, MARITAL_STATUS
from strata.schemas import BRONZE, column_names, struct
from strata.streaming.sinks import BATCH_COLUMN, batch_folder, read_batches, write_batch

COLUMNS = column_names(BRONZE["crm_cust_info"])


def start(
    spark: SparkSession,
    source: str,
    root: str,
    *,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the stream from Parquet files of raw customer rows under ``source``."""
    table = f"{root}/latest"
    reader = spark.readStream.schema(struct(BRONZE["crm_cust_info"]))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(source)
    winners = (
        rows.where(F.col("cst_id").isNotNull())
        .groupBy("cst_id")
        .agg(F.min(newest_first(rows, "cst_id", "cst_create_date", CUSTOMER_TIES)).alias("winner"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = unpack_winner(batch, COLUMNS, "cst_id", "winner")
        if batch_id:
            before = spark.read.schema(struct(BRONZE["crm_cust_info"])).parquet(batch_folder(table, batch_id - 1))
            changed = latest_per_key(before.unionByName(changed), "cst_id", "cst_create_date", CUSTOMER_TIES)
        write_batch(changed, table, batch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def result(spark: SparkSession, root: str) -> DataFrame:
    """The current latest row per customer id, cleaned like silver customers."""
    versions = read_batches(spark, f"{root}/latest", struct(BRONZE["crm_cust_info"]))
    newest = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    return versions.where(F.col(BATCH_COLUMN) == newest).select(
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )
