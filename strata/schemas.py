"""Column layouts of the warehouse tables, as Spark DDL strings.

Bronze tables hold the delivered extracts typed but otherwise untouched; silver tables
are cleaned copies stamped with ``dwh_load_date``; gold holds the star schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

#: Bronze layouts, in the column order of the delivered files.
BRONZE = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

#: Load order of the six sources: CRM first, then ERP.
SOURCE_ORDER = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)

_STAMP = ", dwh_load_date timestamp_ntz"

SILVER = {
    "crm_cust_info": BRONZE["crm_cust_info"] + _STAMP,
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date" + _STAMP
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
        + _STAMP
    ),
    "erp_cust_az12": BRONZE["erp_cust_az12"] + _STAMP,
    "erp_loc_a101": BRONZE["erp_loc_a101"] + _STAMP,
    "erp_px_cat_g1v2": BRONZE["erp_px_cat_g1v2"] + _STAMP,
}

GOLD = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, gender string, marital_status string, "
        "birth_date date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, category_id string, product_number string, "
        "product_name string, category string, subcategory string, maintenance string, "
        "cost int, line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales int, quantity int, price int"
    ),
}

LANDING_LINES = "file_name string, line_no bigint, line string"

#: Longest text a typed warehouse table accepts, in characters.
MAX_TEXT_LENGTH = 50


_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


def fields(ddl: str) -> list[tuple[str, str]]:
    """(name, type) pairs of a flat ``name type, ...`` column list."""
    pairs = []
    for item in ddl.split(","):
        name, kind = item.split()
        pairs.append((name, kind))
    return pairs


def struct(ddl: str) -> T.StructType:
    """The ``StructType`` of a flat column list."""
    return T.StructType([T.StructField(n, _TYPES[k], True) for n, k in fields(ddl)])


def column_names(ddl: str) -> list[str]:
    return [n for n, _ in fields(ddl)]
