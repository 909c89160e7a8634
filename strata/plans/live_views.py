"""The star schema as catalog views that always show the current silver tables.

The views are defined once. Reading one runs its query over the silver tables as they are
then, so nothing has to be published after a load. Their rows are those of the dimensions
and the fact that ``loads.publish_gold`` writes; publish instead when many readers share
one load, as each reading of a view computes it again.

A view cannot run the jobs that number published dimensions, so it numbers its rows in
itself: they fall into buckets of ids, each bucket is numbered in its own task, and a
running sum over the few bucket sizes makes the numbers continuous.
"""

from __future__ import annotations

from strata.schemas import GOLD, column_names
from strata.sources.store import TableStore

#: Ids that share a bucket, and so a task, when a view numbers its rows.
IDS_PER_BUCKET = 100_000


def _numbered(rows: str, key: str, order: list[str]) -> str:
    """A query that numbers the result of ``rows`` 1..N in the order of all its columns.

    ``order`` lists the columns that decide first; the first of them is a whole number.
    """
    columns = [c for c in column_names(GOLD[_TABLE_OF[key]]) if c != key]
    full_order = ", ".join(f"{c} ASC NULLS FIRST" for c in order + [c for c in columns if c not in order])
    return f"""
        WITH bucketed AS (
            SELECT *, coalesce(floor({order[0]} / {IDS_PER_BUCKET}), {-(1 << 62)}) AS bucket FROM ({rows})
        ),
        sizes AS (SELECT bucket AS sized_bucket, count(*) AS size FROM bucketed GROUP BY bucket),
        starts AS (SELECT sized_bucket, sum(size) OVER (ORDER BY sized_bucket) - size AS before FROM sizes)
        SELECT before + row_number() OVER (PARTITION BY bucket ORDER BY {full_order}) AS {key}, {", ".join(columns)}
        FROM bucketed JOIN starts ON bucket = sized_bucket
    """


_TABLE_OF = {"customer_key": "dim_customers", "product_key": "dim_products"}


def _same_key(left: str, right: str) -> str:
    """Text keys match ignoring case and trailing spaces."""
    return f"upper(rtrim({left})) = upper(rtrim({right}))"


def define_gold_views(store: TableStore) -> None:
    """Define dim_customers, dim_products and fact_sales over the store's silver tables.

    The silver tables must exist, empty ones included. Read the views by
    ``store.view_name("gold", ...)``.
    """
    silver = {table: store.view_name("silver", table) for table in store.tables("silver")}
    customers = f"""
        SELECT crm.cst_id AS customer_id, crm.cst_key AS customer_number, crm.cst_firstname AS first_name,
               crm.cst_lastname AS last_name, place.cntry AS country,
               if(crm.cst_gndr <> 'n/a', crm.cst_gndr, coalesce(person.gen, 'n/a')) AS gender,
               crm.cst_marital_status AS marital_status, person.bdate AS birth_date, crm.cst_create_date AS create_date
        FROM {silver["crm_cust_info"]} crm
        LEFT JOIN {silver["erp_cust_az12"]} person ON {_same_key("person.cid", "crm.cst_key")}
        LEFT JOIN {silver["erp_loc_a101"]} place ON {_same_key("place.cid", "crm.cst_key")}
    """
    products = f"""
        SELECT version.prd_id AS product_id, version.cat_id AS category_id, version.prd_key AS product_number,
               version.prd_nm AS product_name, lookup.cat AS category, lookup.subcat AS subcategory,
               lookup.maintenance, version.prd_cost AS cost, version.prd_line AS line, version.prd_start_dt AS start_date
        FROM (SELECT * FROM {silver["crm_prd_info"]} WHERE prd_end_dt IS NULL) version
        LEFT JOIN {silver["erp_px_cat_g1v2"]} lookup ON {_same_key("lookup.id", "version.cat_id")}
    """
    store.create_view(
        "gold", "dim_customers", _numbered(customers, "customer_key", ["customer_id", "country", "birth_date", "gender"])
    )
    store.create_view(
        "gold", "dim_products", _numbered(products, "product_key", ["product_id", "start_date", "product_number"])
    )
    store.create_view("gold", "fact_sales", f"""
        SELECT line.sls_ord_num AS order_number, product.product_key, customer.customer_key,
               line.sls_order_dt AS order_date, line.sls_ship_dt AS shipping_date, line.sls_due_dt AS due_date,
               line.sls_sales AS sales, line.sls_quantity AS quantity, line.sls_price AS price
        FROM {silver["crm_sales_details"]} line
        LEFT JOIN {store.view_name("gold", "dim_customers")} customer ON customer.customer_id = line.sls_cust_id
        LEFT JOIN {store.view_name("gold", "dim_products")} product
               ON {_same_key("product.product_number", "line.sls_prd_key")}
    """)
