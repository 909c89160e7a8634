"""Silver layer: each bronze table cleaned on its own, stamped with the load time.

Every transform is ``DataFrame -> DataFrame`` over one bronze table and reads no
other silver table, so the six can be refreshed independently. Only customers are
shuffled (to keep one row per id) and products (to derive version end dates); the
other four are single map-only passes. Columns named in ``keep``, such as a line's file
and number or the delivered values, are carried in front of the cleaned ones.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import (
    category_id,
    decode,
    int_to_date,
    norm,
    product_number,
    repair_price,
    repair_sales,
    strip_prefix,
    strip_separator,
    trim_spaces,
)
from strata.functions.dates import not_after
from strata.operators.history import DEFAULT_HOT_GROUP_ROWS, latest_per_key, with_validity_end
from strata.schemas import BRONZE, column_names

#: Run date of reproducible loads; production runs pass their own ``as_of``.
STANDARD_AS_OF = "2026-01-01 00:00:00"

MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"M": "Male", "F": "Female"}
ERP_GENDER = {"M": "Male", "MALE": "Male", "F": "Female", "FEMALE": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


#: Customer columns as delivered, and the order in which equally new rows are told apart.
CUSTOMER_COLUMNS = tuple(column_names(BRONZE["crm_cust_info"]))
CUSTOMER_TIES = tuple(c for c in CUSTOMER_COLUMNS if c not in ("cst_id", "cst_create_date"))

#: How the keys of the ERP sources are aligned to customer keys.
KEY_RULES = {
    "erp_cust_az12": lambda key: strip_prefix(key, "NAS"),
    "erp_loc_a101": lambda key: strip_separator(key, "AW-"),
}


def as_of_timestamp(as_of: str | datetime) -> Column:
    """The run's load time as a timestamp_ntz literal."""
    if isinstance(as_of, datetime):
        return F.lit(as_of).cast("timestamp_ntz")
    return F.to_timestamp_ntz(F.lit(str(as_of)))


def _stamp(df: DataFrame, as_of: str | datetime) -> DataFrame:
    return df.withColumn("dwh_load_date", as_of_timestamp(as_of))


def silver_customers(
    bronze: DataFrame, as_of: str | datetime = STANDARD_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Customers: one row per id (the newest), names trimmed, codes decoded.

    Rows without an id are dropped. The newest row has the latest create date (a
    missing date is oldest); ties go to the row smallest in key, names and codes.
    The business key is left as delivered.
    """
    latest = latest_per_key(
        bronze,
        key="cst_id",
        newest_by="cst_create_date",
        ties=CUSTOMER_TIES,
    )
    cleaned = latest.select(
        *keep,
        "cst_id",
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode("cst_marital_status", MARITAL_STATUS).alias("cst_marital_status"),
        decode("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
    )
    return _stamp(cleaned, as_of)


def product_versions(bronze: DataFrame, hot_rows: int = DEFAULT_HOT_GROUP_ROWS) -> DataFrame:
    """Bronze product rows with ``prd_end_dt`` derived from the next version's start.

    Versions of one raw key (compared ignoring case and trailing spaces) are ordered
    by start time and id, NULL first, then by their remaining columns so the order
    is total; each ends the day before the next one starts and the last stays open.
    The delivered end date is never used.
    """
    source = bronze.withColumnRenamed("prd_end_dt", "source_end_dt")
    tie_order = ("prd_start_dt", "prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "source_end_dt")
    versions = with_validity_end(
        source,
        group=norm("prd_key"),
        start="prd_start_dt",
        order=tie_order,
        end_name="prd_end_dt",
        hot_rows=hot_rows,
    )
    return versions.drop("source_end_dt")


def silver_products(
    bronze: DataFrame, as_of: str | datetime = STANDARD_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Product versions: key split into category id and product number, cost
    defaulted to 0, line decoded, start and derived end as dates. Every row is kept."""
    versions = product_versions(bronze)
    cleaned = versions.select(
        *keep,
        "prd_id",
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE, trim=False).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        "prd_end_dt",
    )
    return _stamp(cleaned, as_of)


def silver_sales(
    bronze: DataFrame,
    as_of: str | datetime = STANDARD_AS_OF,
    strict: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Order lines: integer dates read as dates, sales and price repaired.

    Both repairs read the raw row. With ``strict`` an eight-digit date that names no
    calendar day fails the query instead of becoming NULL.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    cleaned = bronze.select(
        *keep,
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt", strict).alias("sls_order_dt"),
        int_to_date("sls_ship_dt", strict).alias("sls_ship_dt"),
        int_to_date("sls_due_dt", strict).alias("sls_due_dt"),
        repair_sales(s, q, p).alias("sls_sales"),
        "sls_quantity",
        repair_price(s, q, p).alias("sls_price"),
    )
    return _stamp(cleaned, as_of)


def silver_demographics(
    bronze: DataFrame, as_of: str | datetime = STANDARD_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """ERP demographics: ``NAS`` key prefix removed once, future birth dates dropped,
    gender standardised. Repeated keys are kept."""
    run_date = as_of_timestamp(as_of).cast("date")
    cleaned = bronze.select(
        *keep,
        KEY_RULES["erp_cust_az12"]("cid").alias("cid"),
        not_after("bdate", run_date).alias("bdate"),
        decode("gen", ERP_GENDER).alias("gen"),
    )
    return _stamp(cleaned, as_of)


def silver_locations(
    bronze: DataFrame,
    as_of: str | datetime = STANDARD_AS_OF,
    keep: tuple[str, ...] = (),
    countries: Mapping[str, str] | None = None,
) -> DataFrame:
    """ERP countries: hyphens removed from ``AW-`` keys, country codes spelled out,
    blanks made ``n/a``; other names are trimmed and keep their case. ``countries`` gives
    labels to further spellings, or other labels to known ones."""
    trimmed = trim_spaces("cntry")
    blank = F.col("cntry").isNull() | (trimmed == "")
    labels = {**COUNTRY, **{text.upper(): label for text, label in (countries or {}).items()}}
    country = decode("cntry", labels, passthrough=F.when(blank, F.lit("n/a")).otherwise(trimmed))
    cleaned = bronze.select(*keep, KEY_RULES["erp_loc_a101"]("cid").alias("cid"), country.alias("cntry"))
    return _stamp(cleaned, as_of)


def silver_categories(
    bronze: DataFrame, as_of: str | datetime = STANDARD_AS_OF, keep: tuple[str, ...] = ()
) -> DataFrame:
    """The category lookup, copied unchanged."""
    return _stamp(bronze.select(*keep, "id", "cat", "subcat", "maintenance"), as_of)


#: Silver transform of each bronze table.
TRANSFORMS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}
