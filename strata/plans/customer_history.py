"""A customer dimension that keeps its history and its keys while deliveries arrive.

The history is a table in two kinds of parts: the latest version of every customer, which
each merge writes anew, and the versions that a merge closed, which never change again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.keys import with_surrogate_key
from strata.plans import silver
from strata.schemas import struct
from strata.sources.store import TableStore

#: Names of the cleaned customer columns in the history.
ATTRIBUTES = {
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "cst_create_date": "create_date",
}
HISTORY = (
    "customer_key bigint, version int, customer_id bigint, customer_number string, first_name string, "
    "last_name string, marital_status string, gender string, create_date date, from_batch string, to_batch string"
)
LATEST = "latest"
TABLE = ("gold", "customer_history")


def merge_customers(store: TableStore, delivered: DataFrame, batch: str) -> None:
    """Merge the customer rows of one batch into the stored history.

    The rows are cleaned like silver customers first. A new customer gets the next key, in
    the order of ids; one whose row differs from its latest version in any attribute gets a
    new version; all others stay as they are, customers that the batch lacks included.
    Merging the same batch again changes nothing. Batches are merged in their own order.
    """
    store.create_empty(*TABLE, struct(HISTORY))
    parts = store.parts(*TABLE)
    spark = store.spark
    latest = spark.createDataFrame([], struct(HISTORY))
    if LATEST in parts:
        latest = spark.read.schema(struct(HISTORY)).parquet(parts[LATEST])
    cleaned = silver.silver_customers(delivered).select(
        F.col("cst_id").alias("new_id"), *[F.col(c).alias(f"new_{name}") for c, name in ATTRIBUTES.items()]
    )
    differs = reduce(Column.__or__, [~F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in ATTRIBUTES.values()])
    # Both sides grow with the number of customers, so neither may be gathered for a broadcast.
    compared = latest.join(cleaned.hint("merge"), F.col("customer_id") == F.col("new_id"), "left").withColumn(
        "changed", F.col("new_id").isNotNull() & differs
    )
    columns = latest.columns
    given = {f"new_{name}": F.col(f"new_{name}").alias(name) for name in ATTRIBUTES.values()}

    def started(rows: DataFrame, key: Column, version: Column) -> DataFrame:
        return rows.select(
            key.alias("customer_key"), version.cast("int").alias("version"), F.col("new_id").alias("customer_id"),
            *given.values(), F.lit(batch).alias("from_batch"), F.lit(None).cast("string").alias("to_batch"),
        )

    known = latest.count()
    unseen = cleaned.join(latest.hint("merge"), F.col("customer_id") == F.col("new_id"), "left_anti")
    numbered = with_surrogate_key(unseen, "place", [F.col("new_id")])
    changed = compared.where("changed")
    store.replace_parts(*TABLE, [], {
        LATEST: compared.where("NOT changed").select(*columns)
        .unionByName(started(changed, F.col("customer_key"), F.col("version") + 1))
        .unionByName(started(numbered, F.col("place") + known, F.lit(1))),
        f"closed {len(parts)} {batch}": changed.withColumn("to_batch", F.lit(batch)).select(*columns),
    })
