"""The warehouse's data-quality checks.

Each check takes a ``Warehouse`` and returns its violations (or a profile) as a
DataFrame; an empty result means the check passes. ``quality_report`` counts the
violations of every check in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import is_padded, norm, prefer, repair_price, repair_sales
from strata.operators.joins import lookup_join, not_in
from strata.operators.quality import (
    conflicting_values,
    count_rows,
    duplicate_keys,
    key_range,
    labelled_value_counts,
    long_values,
    padded_values,
    repeated_rows,
    union_all,
)
from strata.plans.silver import as_of_timestamp, product_versions
from strata.plans.warehouse import Warehouse
from strata.schemas import MAX_TEXT_LENGTH, SOURCE_ORDER
from strata.session import work_dir

SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
    "sls_sales", "sls_quantity", "sls_price",
]
INT_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_duplicate_key(w: Warehouse, table: str = "crm_cust_info", key: str = "cst_id") -> DataFrame:
    """Key values of a bronze table held by more than one row."""
    return duplicate_keys(w.bronze(table), key)


def check_primary_key(w: Warehouse) -> DataFrame:
    """Product version ids that repeat or are missing in silver products."""
    return duplicate_keys(w.silver("crm_prd_info"), "prd_id", include_null=True)


def check_whitespace(w: Warehouse) -> DataFrame:
    """Values with leading or trailing spaces in columns that should be trimmed."""
    sc, sp = w.silver("crm_cust_info"), w.silver("crm_prd_info")
    return padded_values([
        ("silver_customers", sc, "cst_firstname"),
        ("silver_customers", sc, "cst_lastname"),
        ("silver_products", sp, "prd_key"),
        ("silver_products", sp, "prd_nm"),
        ("erp_px_cat_g1v2", w.bronze("erp_px_cat_g1v2"), "cat"),
    ])


def check_required_text(w: Warehouse) -> DataFrame:
    """Order lines whose order number is missing or padded."""
    c = F.col("sls_ord_num")
    return w.bronze("crm_sales_details").where(c.isNull() | is_padded(c))


def profile_domain(w: Warehouse) -> DataFrame:
    """Value counts of every coded column after cleaning."""
    sc = w.silver("crm_cust_info")
    return labelled_value_counts([
        ("silver_customers", sc, "cst_marital_status"),
        ("silver_customers", sc, "cst_gndr"),
        ("silver_products", w.silver("crm_prd_info"), "prd_line"),
        ("silver_demographics", w.silver("erp_cust_az12"), "gen"),
        ("silver_locations", w.silver("erp_loc_a101"), "cntry"),
        ("erp_px_cat_g1v2", w.bronze("erp_px_cat_g1v2"), "cat"),
        ("dim_customers", w.dim_customers, "gender"),
    ])


def profile_keys(w: Warehouse) -> DataFrame:
    """Each source's join keys with their counts, to compare formats before matching."""
    counts = labelled_value_counts([
        ("crm_sales_details", w.bronze("crm_sales_details"), "sls_prd_key"),
        ("crm_prd_info", w.bronze("crm_prd_info"), "prd_key"),
        ("erp_px_cat_g1v2", w.bronze("erp_px_cat_g1v2"), "id"),
        ("crm_cust_info", w.bronze("crm_cust_info"), "cst_key"),
        ("silver_locations", w.silver("erp_loc_a101"), "cid"),
    ])
    return counts.select(
        F.concat_ws(".", "table_name", "column_name").alias("source"),
        F.col("value").alias("key_value"),
        "row_count",
    )


def unmatched_keys(
    check_name: str,
    child: DataFrame,
    child_column: str,
    parent: DataFrame,
    parent_column: str,
    text: bool = True,
) -> DataFrame:
    """Child keys with no parent, with their row counts.

    Text keys compare ignoring case and trailing spaces and are shown by their
    smallest spelling. NULL child keys are skipped and NULL parent keys match
    nothing, so one NULL parent cannot hide every orphan.
    """
    key_of = norm if text else F.col
    parents = (
        parent.select(key_of(parent_column).alias("__parent_key"))
        .where(F.col("__parent_key").isNotNull())
        .distinct()
    )
    # Rows are folded to one per key before the join, so a frequent key costs no more there.
    keys = (
        child.where(F.col(child_column).isNotNull())
        .groupBy(key_of(child_column).alias("__child_key"))
        .agg(F.min(F.col(child_column)).cast("string").alias("child_key"), F.count(F.lit(1)).alias("row_count"))
    )
    orphans = lookup_join(keys, parents, F.col("__child_key"), F.col("__parent_key"), "left_anti")
    return orphans.select(F.lit(check_name).alias("check_name"), "child_key", "row_count")


def check_orphans(w: Warehouse) -> DataFrame:
    """Sales without product or customer, locations without customer, unused categories."""
    sales = w.bronze("crm_sales_details")
    return union_all([
        unmatched_keys("sales_product", sales, "sls_prd_key", w.silver("crm_prd_info"), "prd_key"),
        unmatched_keys("sales_customer", sales, "sls_cust_id", w.silver("crm_cust_info"), "cst_id", text=False),
        unmatched_keys("location_customer", w.silver("erp_loc_a101"), "cid", w.silver("crm_cust_info"), "cst_key"),
        unmatched_keys("category_product", w.bronze("erp_px_cat_g1v2"), "id", w.silver("crm_prd_info"), "cat_id"),
    ])


def orphan_products_not_in(w: Warehouse) -> DataFrame:
    """Sales product keys ``NOT IN`` the silver product keys, with SQL's NULL rules."""
    sold = w.bronze("crm_sales_details").groupBy(norm("sls_prd_key").alias("__key")).agg(
        F.min("sls_prd_key").alias("sls_prd_key")
    )
    return not_in(sold, F.col("__key"), w.silver("crm_prd_info"), norm("prd_key")).select("sls_prd_key")


def check_non_negative(w: Warehouse) -> DataFrame:
    """Silver products whose cost is missing or negative."""
    c = F.col("prd_cost")
    return w.silver("crm_prd_info").where(c.isNull() | (c < 0)).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_cost"
    )


def check_product_date_order(w: Warehouse) -> DataFrame:
    """Silver product versions that start after their derived end."""
    return w.silver("crm_prd_info").where(F.col("prd_start_dt") > F.col("prd_end_dt")).select(
        "prd_id", "prd_key", "prd_start_dt", "prd_end_dt"
    )


def check_sales_date_order(w: Warehouse) -> DataFrame:
    """Order lines whose raw order date is after the ship or due date."""
    o = F.col("sls_order_dt")
    return w.bronze("crm_sales_details").where((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt")))


def check_int_date(w: Warehouse) -> DataFrame:
    """Integer dates that are zero, negative or not eight characters long."""
    columns = [F.struct(F.lit(name).alias("column_name"), F.col(name).alias("c")) for name in INT_DATE_COLUMNS]
    c = F.col("c")
    return (
        w.bronze("crm_sales_details")
        .select(F.inline(F.array(*columns)))
        .where(c.isNotNull() & ((c <= 0) | (F.length(c.cast("string")) != 8)))
        .groupBy("column_name", F.nullif(c, F.lit(0)).alias("value"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def check_sales_equation(w: Warehouse) -> DataFrame:
    """Order lines whose amounts are missing, negative or inconsistent, with repairs."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        s.isNull() | q.isNull() | p.isNull()
        | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
        | (s < 0) | (q < 0) | (p < 0)
    )
    return w.bronze("crm_sales_details").where(bad).select(
        s.alias("raw_sales"), q.alias("raw_quantity"), p.alias("raw_price"),
        repair_sales(s, q, p).alias("sales"), repair_price(s, q, p).alias("price"),
    )


def check_key_prefix(w: Warehouse, prefix: str = "NAS") -> DataFrame:
    """Customer keys that still start with the ERP prefix after cleaning."""
    items = [
        ("silver_customers", w.silver("crm_cust_info"), "cst_key"),
        ("silver_demographics", w.silver("erp_cust_az12"), "cid"),
    ]
    counts = labelled_value_counts(items, where=lambda c: F.upper(c).startswith(prefix.upper()))
    return counts.select("table_name", F.col("value").alias("key_value"), "row_count")


def check_future_date(w: Warehouse) -> DataFrame:
    """Bronze birth dates later than the run date."""
    run_date = as_of_timestamp(w.as_of).cast("date")
    return (
        w.bronze("erp_cust_az12")
        .where(F.col("bdate") > run_date)
        .groupBy("bdate")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def inspect_key(w: Warehouse, key_value: int = 11000) -> DataFrame:
    """Every raw CRM row of one customer id."""
    return w.bronze("crm_cust_info").where(F.col("cst_id") == F.lit(key_value))


def check_source_precedence(w: Warehouse, key_value: int | None = None) -> DataFrame:
    """Joined customers whose merged gender differs from the CRM value."""
    rows = w.enriched_customers
    if key_value is not None:
        rows = rows.where(F.col("cst_id") == F.lit(key_value))
    merged = prefer("cst_gndr", "erp_gen")
    return rows.where(~merged.eqNullSafe(F.col("cst_gndr"))).select(
        "cst_id",
        F.col("cst_gndr").alias("crm_gender"),
        F.col("erp_gen").alias("erp_gender"),
        merged.alias("merged_gender"),
    )


def check_star_integrity(w: Warehouse) -> DataFrame:
    """Fact rows whose customer or product key is NULL or names no dimension row."""
    return _broken_links(w, w.shared_fact)


def _broken_links(w: Warehouse, fact: DataFrame) -> DataFrame:
    work_dir(fact.sparkSession)
    rows = fact
    broken = F.lit(False)
    for key, dimension in (("customer_key", w.dim_customers), ("product_key", w.dim_products)):
        # Only the distinct keys are matched with the dimension. Those it lacks are few as a
        # rule, and then the fact itself need not move.
        used = fact.select(F.col(key).alias("__used")).where("__used IS NOT NULL").distinct()
        known = dimension.select(F.col(key).alias("__known"))
        lost = lookup_join(used, known, F.col("__used"), F.col("__known"), "left_anti")
        lost = lost.select(F.col("__used").alias(f"__lost_{key}")).checkpoint()
        rows = lookup_join(rows, lost, F.col(key), F.col(f"__lost_{key}"), "left")
        broken = broken | F.col(key).isNull() | F.col(f"__lost_{key}").isNotNull()
    return rows.where(broken).select(*fact.columns)


def check_join_fanout(w: Warehouse) -> DataFrame:
    """Natural keys held by more than one dimension row."""
    customers = (
        w.dim_customers.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where("row_count > 1")
        .select(
            F.lit("dim_customers").alias("dimension"),
            F.col("customer_id").cast("string").alias("natural_key"),
            "row_count",
        )
    )
    products = (
        w.dim_products.groupBy(norm("product_number").alias("__key"))
        .agg(F.min("product_number").alias("natural_key"), F.count(F.lit(1)).alias("row_count"))
        .where("row_count > 1")
        .select(F.lit("dim_products").alias("dimension"), "natural_key", "row_count")
    )
    return customers.unionByName(products)


def check_surrogate_keys(w: Warehouse) -> DataFrame:
    """Whether each dimension's keys run exactly 1..N."""
    return key_range(w.dim_customers, "customer_key", "dim_customers").unionByName(
        key_range(w.dim_products, "product_key", "dim_products")
    )


def check_current_version(w: Warehouse) -> DataFrame:
    """Raw product keys without exactly one current version."""
    versions = product_versions(w.bronze("crm_prd_info"))
    return (
        versions.groupBy(norm("prd_key").alias("__key"))
        .agg(
            F.min("prd_key").alias("prd_key"),
            F.count(F.when(F.col("prd_end_dt").isNull(), 1)).alias("current_rows"),
        )
        .where(F.col("current_rows") != 1)
        .select("prd_key", "current_rows")
    )


def check_field_lengths(w: Warehouse, max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Bronze text values longer than the typed tables allow."""
    frames = [long_values(t, w.bronze(t), max_length) for t in SOURCE_ORDER]
    return union_all([f for f in frames if f is not None])


def check_repeated_rows(w: Warehouse) -> DataFrame:
    """Order lines delivered more than once as exact copies."""
    return repeated_rows(w.bronze("crm_sales_details"))


def check_conflicting_sources(w: Warehouse) -> DataFrame:
    """ERP customer keys whose repeated rows disagree after cleaning.

    Keys compare ignoring case and trailing spaces. Such keys give a customer
    several dimension rows.
    """
    demo = w.silver("erp_cust_az12").select("cid", "bdate", "gen")
    loc = w.silver("erp_loc_a101").select("cid", "cntry")
    return union_all([
        conflicting_values(demo, norm("cid"), ["bdate", "gen"]).select(
            F.lit("silver_demographics").alias("table_name"), "key_value", "row_count", "distinct_values"
        ),
        conflicting_values(loc, norm("cid"), ["cntry"]).select(
            F.lit("silver_locations").alias("table_name"), "key_value", "row_count", "distinct_values"
        ),
    ])


#: Checks counted by ``quality_report``, in report order.
REPORTED_CHECKS = {
    "check_duplicate_key": check_duplicate_key,
    "check_primary_key": check_primary_key,
    "check_whitespace": check_whitespace,
    "check_required_text": check_required_text,
    "check_orphans": check_orphans,
    "check_non_negative": check_non_negative,
    "check_product_date_order": check_product_date_order,
    "check_sales_date_order": check_sales_date_order,
    "check_int_date": check_int_date,
    "check_sales_equation": check_sales_equation,
    "check_key_prefix": check_key_prefix,
    "check_future_date": check_future_date,
    "check_source_precedence": check_source_precedence,
    # The report counts the rows, so the fact's other columns need not be moved and kept.
    "check_star_integrity": lambda w: _broken_links(w, w.shared_fact_keys),
    "check_join_fanout": check_join_fanout,
    "check_current_version": check_current_version,
}


def quality_report(w: Warehouse) -> DataFrame:
    """Violations per check, one row each; surrogate keys count the failing dimensions."""
    counts = [count_rows(name, check(w)) for name, check in REPORTED_CHECKS.items()]
    keys = check_surrogate_keys(w).where(~F.col("ok"))
    counts.append(count_rows("check_surrogate_keys", keys))
    return union_all(counts)


def reconcile_layer_counts(w: Warehouse) -> DataFrame:
    """Rows per source in bronze, silver and gold (NULL where gold has no table)."""
    gold_of = {
        "crm_cust_info": w.dim_customers,
        "crm_prd_info": w.dim_products,
        "crm_sales_details": w.fact_sales,
    }
    counts = []
    for table in SOURCE_ORDER:
        layers = [("bronze", w.bronze(table)), ("silver", w.silver(table))]
        if table in gold_of:
            layers.append(("gold", gold_of[table]))
        for layer, df in layers:
            counts.append(count_rows(table, df, "table_name", "rows").withColumn("layer", F.lit(layer)))
    stacked = union_all(counts)
    return stacked.groupBy("table_name").agg(*[
        F.max(F.when(F.col("layer") == layer, F.col("rows"))).alias(f"{layer}_rows")
        for layer in ("bronze", "silver", "gold")
    ])
