"""Changes to a loaded warehouse: new sales carried through, customers erased, a rule replaced.

Each works on the stored tables and touches only what the change reaches.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import norm
from strata.operators.joins import lookup_join
from strata.plans import gold, loads, silver
from strata.plans.customer_history import ATTRIBUTES
from strata.plans.customer_history import TABLE as HISTORY
from strata.sources import landing
from strata.sources.store import TableStore

log = logging.getLogger(__name__)

SALES = "crm_sales_details"
MONTHLY = ("gold", "monthly_sales")


# -- new sales -----------------------------------------------------------------------

def _monthly(fact: DataFrame, new: bool) -> DataFrame:
    """Lines and sales per order month, counted as those of the latest delivery if ``new``."""
    lines, sales = F.count(F.lit(1)), F.sum("sales")
    return fact.groupBy(F.trunc("order_date", "month").alias("order_month")).agg(
        lines.alias("order_lines"),
        (lines if new else F.lit(0).cast("bigint")).alias("new_lines"),
        sales.alias("total_sales"),
        (sales if new else F.lit(None).cast("bigint")).alias("new_sales"),
    )


def summarise_months(store: TableStore) -> None:
    """Store the monthly summary of the whole published fact, which deliveries then add to."""
    store.replace(*MONTHLY, _monthly(store.table("gold", "fact_sales"), new=False))


def add_sales(
    store: TableStore, lines: DataFrame, batch: str, as_of: str | datetime | None = None
) -> DataFrame:
    """Add one batch's good order lines to bronze, silver, the fact and its monthly summary.

    Only the delivered lines are cleaned and given keys; the rows before them stay in their
    files. The four tables are published together, so a failure leaves all of them as they
    were. Bad lines are quarantined. Adding a batch twice counts its lines twice. Customers
    and products that are new since the dimensions were published get no key until the next
    ``publish_gold``. Returns the summary.
    """
    source = landing.SOURCES[SALES]
    file_name = f"{batch.rstrip('/')}{source.suffix}"
    parsed = landing.parse(lines.where(F.col("file_name") == file_name), source)
    loads.quarantine(store, {f"/{file_name}": parsed.where(F.col("reason").isNotNull())})
    delivered = parsed.where(F.col("reason").isNull()).select(*[name for name, _ in source.fields])
    bronze = store.stage("bronze", SALES, delivered, add=True)
    cleaned = silver.silver_sales(store.read_staged(bronze), as_of or loads.current_time())
    cleaned = store.stage("silver", SALES, cleaned, add=True)
    keyed = gold.fact_sales(
        store.read_staged(cleaned), store.table("gold", "dim_customers"), store.table("gold", "dim_products")
    )
    fact = store.stage("gold", "fact_sales", keyed, add=True)
    before = store.table(*MONTHLY).withColumns(
        {"new_lines": F.lit(0).cast("bigint"), "new_sales": F.lit(None).cast("bigint")}
    )
    sums = [F.sum(c).alias(c) for c in before.columns if c != "order_month"]
    months = before.unionByName(_monthly(store.read_staged(fact), new=True)).groupBy("order_month").agg(*sums)
    store.commit(bronze, cleaned, fact, store.stage(*MONTHLY, months))
    return store.table(*MONTHLY)


# -- erased customers ----------------------------------------------------------------

def _without_keys(lines: DataFrame, keys: DataFrame) -> DataFrame:
    """``lines`` but for those that contain a key anywhere, hyphens in the line left out.

    Every piece of a line that is as long as some key is looked up among the keys.
    """
    lengths = [n for (n,) in keys.select(F.length("erased_key")).distinct().collect()]
    if not lengths:
        return lines
    plain = F.upper(F.replace("line", F.lit("-"), F.lit("")))
    pieces = [F.regexp_extract_all(plain, F.lit(f"(?s)(?=(.{{{n}}}))"), F.lit(1)) for n in lengths]
    cut = lines.select("line").distinct().select("line", F.explode(F.concat(*pieces)).alias("piece"))
    held = lookup_join(cut, keys, F.col("piece"), F.col("erased_key"), "left_semi")
    held = held.select(F.col("line").alias("held_line")).distinct()
    return lookup_join(lines, held, F.col("line"), F.col("held_line"), "left_anti")


def _replace_every_part(store: TableStore, layer: str, table: str, change) -> None:
    schema = store.table(layer, table).schema
    parts = store.parts(layer, table)
    store.replace_parts(
        layer, table, [], {part: change(store.spark.read.schema(schema).parquet(path)) for part, path in parts.items()}
    )


def erase_customers(store: TableStore, ids: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Remove the personal data of some customers from every layer and from quarantine.

    ``ids`` has one column of customer ids. Their rows go from the customer sources, as do
    rejected lines that contain one of their keys. Silver and gold are built again from the
    rest, and a kept customer history loses their attributes. Sales lines stay, without a
    customer. Versions that held the erased rows are deleted if this store object wrote them;
    folders of earlier sessions are named in a warning, and delivered files are the sender's.
    A run that failed can be repeated. Returns the rows of every table before and after.
    """
    before = _all_counts(store)
    ids = ids.select(F.col(ids.columns[0]).cast("bigint").alias("erased_id")).distinct()
    customers = store.table("bronze", "crm_cust_info")
    erased = lookup_join(customers, ids, F.col("cst_id"), F.col("erased_id"), "left_semi")
    keys = erased.select(norm("cst_key").alias("erased_key")).where("erased_key <> ''").distinct()

    # The keys are known only as long as bronze has them, so bronze comes last.
    _replace_every_part(store, "audit", "quarantine", lambda lines: _without_keys(lines, keys))
    if store.exists(*HISTORY):
        _replace_every_part(store, *HISTORY, lambda versions: _without_attributes(versions, ids))
    kept = {"crm_cust_info": lookup_join(customers, ids, F.col("cst_id"), F.col("erased_id"), "left_anti")}
    for table, key_rule in silver.KEY_RULES.items():
        rows = store.table("bronze", table)
        kept[table] = lookup_join(rows, keys, norm(key_rule("cid")), F.col("erased_key"), "left_anti")
    store.commit(*[store.stage("bronze", table, rows) for table, rows in kept.items()])

    loads.load_silver(store, as_of)
    loads.publish_gold(store)
    left = store.drop_replaced()
    if left:
        log.warning("Replaced versions of earlier sessions may hold erased rows: %s", ", ".join(left))
    after = _all_counts(store)
    return store.spark.createDataFrame(
        [(*table, rows, after[table]) for table, rows in before.items()],
        "layer string, table_name string, rows_before bigint, rows_after bigint",
    )


def _without_attributes(versions: DataFrame, ids: DataFrame) -> DataFrame:
    marked = lookup_join(versions, ids, F.col("customer_id"), F.col("erased_id"), "left")
    kept = {name: F.when(F.col("erased_id").isNull(), F.col(name)) for name in ATTRIBUTES.values()}
    return marked.withColumns(kept).drop("erased_id")


def _all_counts(store: TableStore) -> dict[tuple[str, str], int]:
    counts = {(layer, table): rows for layer, table, rows in loads.table_counts(store)}
    return counts | {("quarantine", "quarantine"): store.table("audit", "quarantine").count()}


# -- changed rules -------------------------------------------------------------------

def _country_totals(store: TableStore, when: str) -> DataFrame:
    """Customers and sales per country of the published star schema, in columns named for ``when``."""
    customers = store.table("gold", "dim_customers").select("customer_key", "country")
    bought = store.table("gold", "fact_sales").where("customer_key IS NOT NULL").groupBy("customer_key")
    bought = bought.agg(F.sum("sales").alias("sales")).withColumnRenamed("customer_key", "buyer")
    return (
        customers.join(bought, F.col("customer_key") == F.col("buyer"), "left")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias(f"customers_{when}"), F.sum("sales").alias(f"sales_{when}"))
    )


def relabel_countries(
    store: TableStore, countries: Mapping[str, str], as_of: str | datetime | None = None
) -> DataFrame:
    """Clean the stored locations again with further country labels, and publish gold again.

    The other silver tables stay as they are. Returns customers and sales per country before
    and after.
    """
    before = _country_totals(store, "before")
    stored = store.table("bronze", "erp_loc_a101")
    store.replace(
        "silver", "erp_loc_a101", silver.silver_locations(stored, as_of or loads.current_time(), countries=countries)
    )
    loads.publish_gold(store)
    both = before.unionByName(_country_totals(store, "after"), allowMissingColumns=True)
    totals = ["customers_before", "customers_after", "sales_before", "sales_after"]
    return both.groupBy("country").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in totals])
