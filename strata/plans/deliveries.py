"""What deliveries bring: changes from one to the next, and where each customer came from.

Both read the delivered lines (file_name, line_no, line). A batch is the first folder of a
file's path; batches follow each other by name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import norm
from strata.operators.history import latest_per_key
from strata.operators.joins import lookup_join
from strata.plans import silver
from strata.sources import landing

#: The column that names a record in each source.
RECORD_KEYS = {
    "crm_cust_info": "cst_id",
    "crm_prd_info": "prd_id",
    "crm_sales_details": "sls_ord_num",
    "erp_cust_az12": "cid",
    "erp_loc_a101": "cid",
    "erp_px_cat_g1v2": "id",
}


def batch_of(file_name: str | Column) -> Column:
    """The batch that a delivered file belongs to."""
    return F.substring_index(file_name, "/", 1)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _typed_text(columns: list[str]) -> Column:
    """A row's typed values as one text; equal texts mean equal rows.

    Delivered fields hold no comma, and an empty field is the same as a missing value.
    """
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def _record_versions(lines: DataFrame, table: str) -> DataFrame:
    """Per batch and record: how many rows it has, and two sums that tell its rows.

    The sums don't depend on the order of the rows, and they can be formed in every task
    before rows move, so a key that holds much of the data is no burden.
    """
    source = landing.SOURCES[table]
    columns = [name for name, _ in source.fields]
    hashes = {"first_sum": F.xxhash64("row"), "second_sum": F.xxhash64("row", F.lit(1))}
    return (
        landing.good_rows(lines, source)
        .select(
            F.lit(table).alias("source_table"),
            batch_of("file_name").alias("batch"),
            F.col(RECORD_KEYS[table]).cast("string").alias("record_key"),
            _typed_text(columns).alias("row"),
        )
        .groupBy("source_table", "batch", "record_key")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.sum(value.cast("decimal(20,0)")).alias(name) for name, value in hashes.items()],
        )
    )


def delivery_changes(lines: DataFrame, **join_options) -> DataFrame:
    """Records that a delivery adds, removes or changes against the one before.

    A record is all rows of a source that share its key (a missing key is one key too). Each
    source is compared with its own latest earlier batch that has a file for it; its first
    batch gives no rows. A record has changed when its rows differ in any typed value or in
    how often they occur; the order of lines does not matter. Returns source_table, batch,
    previous_batch, record_key, change ('added', 'removed' or 'changed'), rows_before and
    rows_after.
    """
    by_source = Window.partitionBy("source_table").orderBy("batch")
    successions = (
        lines.select(landing.source_of(F.col("file_name")).alias("source_table"), batch_of("file_name").alias("batch"))
        .where("source_table IS NOT NULL")
        .distinct()
        .select("source_table", "batch", F.lag("batch").over(by_source).alias("previous_batch"))
        .where("previous_batch IS NOT NULL")
    )
    versions = _union([_record_versions(lines, table) for table in landing.SOURCES])
    sides = []
    for side, own in (("after", "batch"), ("before", "previous_batch")):
        pairs = successions.select(
            F.concat_ws("/", "source_table", own).alias("delivery"),
            F.col("batch").alias("compared_batch"),
            F.col("previous_batch"),
        )
        key = F.concat_ws("/", "source_table", "batch")
        sides.append(
            lookup_join(versions, pairs, key, F.col("delivery"), "inner", **join_options)
            .drop("batch", "delivery")
            .withColumn("side", F.lit(side))
        )

    def on(side: str, column: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)).otherwise(0)).alias(f"{column}_{side}")

    values = ("rows", "first_sum", "second_sum")
    compared = (
        _union(sides)
        .groupBy("source_table", F.col("compared_batch").alias("batch"), "previous_batch", "record_key")
        .agg(*[on(side, value) for value in values for side in ("before", "after")])
    )
    differs = reduce(Column.__or__, [F.col(f"{v}_before") != F.col(f"{v}_after") for v in values])
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return compared.where(differs).select(
        "source_table", "batch", "previous_batch", "record_key", change.alias("change"), "rows_before", "rows_after"
    )


def trace_customers(lines: DataFrame, **join_options) -> DataFrame:
    """The delivered lines behind every customer, one row per customer, batch and line.

    role tells what a line gave: 'master' is the customer line that cleaning keeps for the
    id, 'superseded' are the id's other lines, 'demographics' and 'location' are the lines
    whose cleaned key is the master's. Each batch is traced by itself. Returns customer_id,
    file_name, line_no, role and line.
    """
    def delivered(table: str) -> DataFrame:
        source = landing.SOURCES[table]
        return landing.parse(lines, source).where("reason IS NULL").drop("reason", "field_count")

    customers = delivered("crm_cust_info").where("cst_id IS NOT NULL")
    # Lines that are equal in all columns are told apart by their number, the last tie.
    masters = latest_per_key(
        customers.select(
            F.struct(batch_of("file_name").alias("batch"), "cst_id").alias("owner"), *silver.CUSTOMER_COLUMNS, "line_no", "file_name"
        ),
        key="owner",
        newest_by="cst_create_date",
        ties=[*silver.CUSTOMER_TIES, "line_no"],
    )
    kept = masters.select(F.col("file_name").alias("master_file"), F.col("line_no").alias("master_line"))
    is_master = (F.col("file_name") == F.col("master_file")) & (F.col("line_no") == F.col("master_line"))
    role = F.when(F.col("master_line").isNotNull(), "master").otherwise("superseded")
    traced = [customers.join(kept, is_master, "left").withColumn("role", role).withColumnRenamed("cst_id", "customer_id")]

    owners = masters.select(
        F.col("owner.cst_id").alias("customer_id"), F.concat("owner.batch", F.lit("/"), norm("cst_key")).alias("master_key")
    )
    for table, role in (("erp_cust_az12", "demographics"), ("erp_loc_a101", "location")):
        given = delivered(table).withColumn("cid", silver.KEY_RULES[table]("cid"))
        key = F.concat(batch_of("file_name"), F.lit("/"), norm("cid"))
        matched = lookup_join(given, owners, key, F.col("master_key"), "inner", **join_options)
        traced.append(matched.withColumn("role", F.lit(role)))
    return _union([t.select("customer_id", "file_name", "line_no", "role", "line") for t in traced])
