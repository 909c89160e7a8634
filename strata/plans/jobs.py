"""Warehouse jobs over a folder of bronze Parquet tables.

Each function takes a session and the folder holding ``<table>.parquet`` files for
the six bronze tables (and ``landing_lines``, the delivered files as lines), and
returns its result as a DataFrame. Parameters keep the values of a reproducible
standard run unless given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import checks, cleansing, corrections, deliveries, forecast, loads, reports, silver
from strata.plans.customer_history import HISTORY, merge_customers
from strata.plans.customer_history import TABLE as HISTORY_TABLE
from strata.plans.live_views import define_gold_views
from strata.plans.silver import STANDARD_AS_OF
from strata.plans.warehouse import Warehouse
from strata.schemas import SOURCE_ORDER, struct
from strata.session import work_dir
from strata.sources import landing
from strata.sources.bronze import read_table, stream_source
from strata.sources.store import TableStore
from strata.streaming import landing_sales, latest_customers

STANDARD_BATCH = "batch_0001"
#: Country names that the standard cleaning keeps as delivered, with their common labels.
FURTHER_COUNTRIES = {"UK": "United Kingdom", "FRANCE": "France", "ÖSTERREICH": "Austria", "ESPAÑA": "Spain"}


def warehouse(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> Warehouse:
    return Warehouse.from_folder(spark, folder, as_of)


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def new_store(spark: SparkSession, root: str | None = None) -> TableStore:
    """The store at ``root`` with its tables, or one in a new folder under the working folder."""
    if root:
        return TableStore.open(spark, root)
    return TableStore(spark, f"{work_dir(spark)}/warehouse-{uuid.uuid4().hex[:12]}")


def _store_over(spark: SparkSession, folder: str, root: str | None) -> TableStore:
    store = new_store(spark, root)
    loads.attach_bronze(store, folder)
    return store


# -- silver ------------------------------------------------------------------------

def silver_customers(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """Clean CRM customers: newest row per id, names trimmed, codes decoded."""
    return warehouse(spark, folder, as_of).silver("crm_cust_info")


def silver_products(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """Clean CRM product versions with derived end dates."""
    return warehouse(spark, folder, as_of).silver("crm_prd_info")


def silver_sales(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """Clean CRM order lines: dates parsed, amounts repaired."""
    return warehouse(spark, folder, as_of).silver("crm_sales_details")


def silver_demographics(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """Clean ERP demographics aligned to CRM keys."""
    return warehouse(spark, folder, as_of).silver("erp_cust_az12")


def silver_locations(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """Clean ERP countries aligned to CRM keys."""
    return warehouse(spark, folder, as_of).silver("erp_loc_a101")


def silver_categories(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """The category lookup, stamped."""
    return warehouse(spark, folder, as_of).silver("erp_px_cat_g1v2")


def current_products(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every product."""
    cols = ["prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt"]
    return warehouse(spark, folder).silver("crm_prd_info").where("prd_end_dt IS NULL").select(*cols)


# -- gold --------------------------------------------------------------------------

def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with gap-free surrogate keys."""
    return warehouse(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension of current versions with gap-free surrogate keys."""
    return warehouse(spark, folder).dim_products


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales fact keyed by the dimensions' surrogate keys."""
    return warehouse(spark, folder).fact_sales


def sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with its customer and product attributes."""
    return warehouse(spark, folder).sales_star


# -- reports -----------------------------------------------------------------------

def revenue_by_category_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, quantity and lines by product category and customer country."""
    return reports.revenue_by_category_country(warehouse(spark, folder).sales_star)


def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, quantity, orders and buying customers."""
    return reports.revenue_by_month(warehouse(spark, folder).fact_sales)


def revenue_by_year_category(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue by category and subcategory."""
    return reports.revenue_by_year_category(warehouse(spark, folder).product_sales("category", "subcategory"))


def revenue_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and products sold per product line."""
    return reports.revenue_by_product_line(warehouse(spark, folder).product_sales("line", "product_number"))


def revenue_by_country_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and buyers by country, gender and marital status."""
    return reports.revenue_by_country_gender(warehouse(spark, folder).sales_star)


def subcategory_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each subcategory's share of its category's revenue."""
    return reports.subcategory_revenue_share(warehouse(spark, folder).product_sales("category", "subcategory"))


def top_customers_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best customers by revenue."""
    w = warehouse(spark, folder)
    return reports.top_customers_by_revenue(w.fact_sales, w.dim_customers, k)


def top_products_by_revenue(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k best products by revenue."""
    w = warehouse(spark, folder)
    return reports.top_products_by_revenue(w.product_sales("product_key"), w.dim_products, k)


def product_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every product version with its derived validity period."""
    bronze = warehouse(spark, folder).bronze("crm_prd_info")
    return reports.product_version_history(silver.product_versions(bronze))


def sales_by_product_version(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product version valid on each sale's order date."""
    w = warehouse(spark, folder)
    return reports.sales_by_product_version(w.silver("crm_sales_details"), w.silver("crm_prd_info"))


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, revenue and first and last order per customer."""
    return reports.customer_order_summary(warehouse(spark, folder).fact_sales)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, products, quantity and revenue per order."""
    return reports.order_totals(warehouse(spark, folder).fact_sales)


def shipping_lead_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Order-to-shipment days per order month."""
    return reports.shipping_lead_time_by_month(warehouse(spark, folder).fact_sales)


def late_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Lines shipped after their due date."""
    return reports.late_shipments(warehouse(spark, folder).fact_sales)


def products_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Current products never sold."""
    w = warehouse(spark, folder)
    return reports.products_without_sales(w.dim_products, w.product_sales("product_key"))


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who never bought."""
    w = warehouse(spark, folder)
    return reports.customers_without_sales(w.dim_customers, w.fact_sales)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of each month's new customers, how many buy again in later months."""
    return reports.customer_retention(warehouse(spark, folder).fact_sales)


def gross_margin_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Sales, present cost and margin of every sold product."""
    w = warehouse(spark, folder)
    return reports.gross_margin_by_product(w.product_sales("product_key"), w.dim_products)


def forecast_revenue(spark: SparkSession, folder: str, from_month: str = "2026-01-01") -> DataFrame:
    """Every category's expected revenue in the twelve months from ``from_month`` on."""
    w = warehouse(spark, folder)
    return forecast.forecast_revenue(w.product_sales("product_key"), w.dim_products, from_month)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, for bundles and recommendations."""
    return reports.products_bought_together(warehouse(spark, folder).bronze("crm_sales_details"))


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """A few fact rows for a quick look."""
    return reports.preview_rows(warehouse(spark, folder).fact_sales, n)


def approx_distinct_buyers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct buyers per order month."""
    return reports.approx_distinct_buyers_by_month(warehouse(spark, folder).fact_sales)


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct counts of every source's key columns."""
    w = warehouse(spark, folder)
    return reports.approx_key_cardinality({
        "crm_sales_details": (w.bronze("crm_sales_details"), ["sls_ord_num", "sls_prd_key", "sls_cust_id"]),
        "crm_cust_info": (w.bronze("crm_cust_info"), ["cst_id", "cst_key"]),
        "crm_prd_info": (w.bronze("crm_prd_info"), ["prd_key"]),
        "erp_cust_az12": (w.bronze("erp_cust_az12"), ["cid"]),
        "erp_loc_a101": (w.bronze("erp_loc_a101"), ["cid"]),
    })


# -- checks ------------------------------------------------------------------------

def _check(name: str):
    check = getattr(checks, name)

    def run(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
        return check(warehouse(spark, folder, as_of))

    run.__name__ = name
    run.__doc__ = check.__doc__
    return run


check_duplicate_key = _check("check_duplicate_key")
check_primary_key = _check("check_primary_key")
check_whitespace = _check("check_whitespace")
check_required_text = _check("check_required_text")
profile_domain = _check("profile_domain")
profile_keys = _check("profile_keys")
check_orphans = _check("check_orphans")
orphan_products_not_in = _check("orphan_products_not_in")
check_non_negative = _check("check_non_negative")
check_product_date_order = _check("check_product_date_order")
check_sales_date_order = _check("check_sales_date_order")
check_int_date = _check("check_int_date")
check_sales_equation = _check("check_sales_equation")
check_key_prefix = _check("check_key_prefix")
check_future_date = _check("check_future_date")
check_star_integrity = _check("check_star_integrity")
check_join_fanout = _check("check_join_fanout")
check_surrogate_keys = _check("check_surrogate_keys")
check_current_version = _check("check_current_version")
check_field_lengths = _check("check_field_lengths")
reconcile_layer_counts = _check("reconcile_layer_counts")
check_repeated_rows = _check("check_repeated_rows")
check_conflicting_sources = _check("check_conflicting_sources")


def inspect_key(spark: SparkSession, folder: str, id: int = 11000) -> DataFrame:
    """Every raw CRM row of one customer id."""
    return checks.inspect_key(warehouse(spark, folder), id)


def check_source_precedence(spark: SparkSession, folder: str, id: int | None = None) -> DataFrame:
    """Customers whose merged gender differs from the CRM value."""
    return checks.check_source_precedence(warehouse(spark, folder), id)


def cleansing_changes(spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF) -> DataFrame:
    """How many values of each bronze column cleansing filled, emptied or changed."""
    return cleansing.cleansing_changes(warehouse(spark, folder).bronze, as_of)


# -- delivered files ---------------------------------------------------------------

def _csv_load(table: str):
    source = landing.SOURCES[table]

    def run(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
        return loads.load_delivery(new_store(spark, root), landing_lines(spark, folder), source)

    run.__doc__ = (
        f"Good lines of every delivered {source.file} as typed {table} rows; "
        "its bad lines are written to the quarantine table."
    )
    return run


csv_load_customers = _csv_load("crm_cust_info")
csv_load_products = _csv_load("crm_prd_info")
csv_load_sales = _csv_load("crm_sales_details")
csv_load_demographics = _csv_load("erp_cust_az12")
csv_load_locations = _csv_load("erp_loc_a101")
csv_load_categories = _csv_load("erp_px_cat_g1v2")


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: source, header check and line counts."""
    return landing.manifest(landing_lines(spark, folder))


def delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Records that each delivery adds, removes or changes against the one before."""
    return deliveries.delivery_changes(landing_lines(spark, folder))


def trace_customers_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered lines that every customer's values came from, superseded ones included."""
    return deliveries.trace_customers(landing_lines(spark, folder))

def quarantine_bad_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Write every rejected delivered line, with its reason, to the quarantine table."""
    return loads.quarantine_all(new_store(spark, root), landing_lines(spark, folder))


# -- loads ---------------------------------------------------------------------------

def load_bronze(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, root: str | None = None
) -> DataFrame:
    """Refresh the bronze tables from one delivered batch."""
    return loads.load_bronze(new_store(spark, root), landing_lines(spark, folder), batch)


def load_silver(
    spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF, root: str | None = None
) -> DataFrame:
    """Refresh the six silver tables from the bronze tables in ``folder``."""
    return loads.load_silver(_store_over(spark, folder, root), as_of)


def publish_gold(
    spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF, root: str | None = None
) -> DataFrame:
    """Load silver from the bronze tables in ``folder`` and publish the star schema."""
    store = _store_over(spark, folder, root)
    loads.load_silver(store, as_of)
    return loads.publish_gold(store)


def warehouse_full_refresh(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, as_of: str = STANDARD_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Run one delivered batch through bronze, silver and gold."""
    return loads.full_refresh(new_store(spark, root), landing_lines(spark, folder), batch, as_of)


def warehouse_setup(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, as_of: str = STANDARD_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Fill a warehouse, set it up anew, and report every table before and after."""
    store = new_store(spark, root)
    loads.full_refresh(store, landing_lines(spark, folder), batch, as_of)
    before = loads.table_counts(store)
    loads.reset_warehouse(store)
    after = {(layer, table): rows for layer, table, rows in loads.table_counts(store)}
    rows = [(*key, n, tuple(key) in after, after.get(tuple(key))) for *key, n in before]
    return spark.createDataFrame(
        rows, "layer string, table_name string, rows_before bigint, exists_after boolean, rows_after bigint"
    )


def gold_live_views(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, root: str | None = None
) -> DataFrame:
    """Define the star schema once as views, load another batch, and show what the views hold.

    Stage 1 is the state after the first load and stage 2 the one after the batch. Both loads
    are stamped with their own time.
    """
    store = _store_over(spark, folder, root)
    loads.load_silver(store)
    define_gold_views(store)
    rows = _view_totals(spark, store, 1)
    loads.load_bronze(store, landing_lines(spark, folder), batch)
    loads.load_silver(store)
    rows += _view_totals(spark, store, 2)
    return spark.createDataFrame(rows, "stage int, object_name string, row_count bigint, total_sales bigint")


def customer_history(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Merge the customers of every delivered batch, one after another, into their history."""
    store = new_store(spark, root)
    rows = landing.good_rows(landing_lines(spark, folder), landing.SOURCES["crm_cust_info"])
    rows = rows.withColumn("batch", deliveries.batch_of("file_name")).drop("file_name", "line_no")
    for (batch,) in rows.select("batch").distinct().orderBy("batch").collect():
        merge_customers(store, rows.where(F.col("batch") == batch).drop("batch"), batch)
    store.create_empty(*HISTORY_TABLE, struct(HISTORY))
    return store.table(*HISTORY_TABLE)


def _view_totals(spark: SparkSession, store: TableStore, stage: int) -> list[tuple]:
    rows = []
    for name in loads.GOLD_TABLES:
        total = F.sum("sales") if name == "fact_sales" else F.lit(None).cast("bigint")
        rows.append((stage, name, *spark.table(store.view_name("gold", name)).agg(F.count(F.lit(1)), total).first()))
    return rows


def load_restart_after_failure(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """A silver load, a failing strict reload and a plain rerun, table by table."""
    return loads.restart_after_failure(_store_over(spark, folder, root))


def append_sales_delivery(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, root: str | None = None
) -> DataFrame:
    """Append one batch's good sales lines to the bronze sales table."""
    store = new_store(spark, root)
    if not store.exists("bronze", "crm_sales_details"):
        loads.attach_bronze(store, folder)
    return loads.append_delivery(store, landing_lines(spark, folder), batch)


def _published_store(spark: SparkSession, folder: str, as_of: str, root: str | None) -> TableStore:
    """A store over the bronze tables in ``folder`` with silver loaded and gold published."""
    store = _store_over(spark, folder, root)
    loads.load_silver(store, as_of)
    loads.publish_gold(store)
    return store


def gold_incremental_refresh(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, as_of: str = STANDARD_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Publish gold, then add one sales delivery to the written fact and its monthly summary."""
    store = _published_store(spark, folder, as_of, root)
    corrections.summarise_months(store)
    return corrections.add_sales(store, landing_lines(spark, folder), batch, as_of)


def erase_customers(
    spark: SparkSession, folder: str, ids: DataFrame | None = None, as_of: str = STANDARD_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Fill a warehouse and erase customers from all of it, by default those whose id ends in 0."""
    store = _store_over(spark, folder, root)
    if ids is None:
        ids = store.table("bronze", "crm_cust_info").where("cst_id % 10 = 0").select("cst_id")
    for table in SOURCE_ORDER:
        # Erasing rewrites tables of the store, never the folder that was handed in.
        store.replace("bronze", table, store.table("bronze", table))
    loads.quarantine_all(store, landing_lines(spark, folder))
    loads.load_silver(store, as_of)
    loads.publish_gold(store)
    return corrections.erase_customers(store, ids, as_of)


def reprocess_changed_rule(
    spark: SparkSession, folder: str, countries: dict[str, str] | None = None, as_of: str = STANDARD_AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Publish gold, change the country rule, and show what moved between countries."""
    store = _published_store(spark, folder, as_of, root)
    return corrections.relabel_countries(store, FURTHER_COUNTRIES if countries is None else countries, as_of)


def load_audit(
    spark: SparkSession, folder: str, batch: str = STANDARD_BATCH, root: str | None = None
) -> DataFrame:
    """The run log of a full refresh: every bronze, silver and gold table load."""
    store = new_store(spark, root)
    loads.full_refresh(store, landing_lines(spark, folder), batch)
    return store.table("audit", "load_log")


def quality_report(
    spark: SparkSession, folder: str, as_of: str = STANDARD_AS_OF, root: str | None = None
) -> DataFrame:
    """Violations of every data-quality check, also appended to ``audit.quality_report``."""
    w = warehouse(spark, folder, as_of)
    rows = [tuple(r) for r in checks.quality_report(w).collect()]
    result = spark.createDataFrame(rows, "check_name string, violations bigint")
    stamped = result.withColumn("as_of", F.to_timestamp_ntz(F.lit(str(as_of))))
    new_store(spark, root).append("audit", "quality_report", stamped)
    return result


# -- streams -------------------------------------------------------------------------

def stream_landing_sales(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the delivered sales lines into cleaned silver sales rows until caught up."""
    root = root or new_store(spark).root
    query = landing_sales.start(spark, stream_source(folder, "landing_lines"), root)
    query.awaitTermination()
    return landing_sales.result(spark, root)


def stream_latest_customers(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the raw customer rows into the latest-row-per-customer table until caught up."""
    root = root or new_store(spark).root
    query = latest_customers.start(spark, stream_source(folder, "crm_cust_info"), root)
    query.awaitTermination()
    return latest_customers.result(spark, root)
