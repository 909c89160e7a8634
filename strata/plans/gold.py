"""Gold layer: the star schema of two dimensions and a sales fact.

Dimensions get gap-free surrogate keys numbered in parallel, and the fact swaps the
natural keys of each order line for them. All joins are lookups that broadcast a
side only after counting it and otherwise shuffle with hot keys split, so a
customer holding a large share of the sales never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import norm, prefer
from strata.operators.history import current_rows
from strata.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from strata.operators.keys import with_surrogate_key
from strata.schemas import GOLD, column_names


def _ordered(columns: list[str], first: list[str]) -> list:
    rest = [c for c in columns if c not in first]
    return [F.col(c).asc_nulls_first() for c in first + rest]


def enriched_customers(
    ci: DataFrame, ca: DataFrame, cl: DataFrame, key_source: DataFrame | None = None, **join_options
) -> DataFrame:
    """Silver customers with every matching demographics and location row.

    Keys match ignoring case and trailing spaces. A customer without a match keeps
    NULL ERP columns (``erp_cid``, ``erp_bdate``, ``erp_gen``, ``loc_cid``,
    ``loc_cntry``); one with several matches gets several rows. Frequent keys are counted on
    ``key_source``, the delivered customers, when given, so ``ci`` is derived only once.
    """
    join_options = {"hot_source": ci if key_source is None else key_source, **join_options}
    demo = ca.select(
        F.col("cid").alias("erp_cid"), F.col("bdate").alias("erp_bdate"), F.col("gen").alias("erp_gen")
    )
    loc = cl.select(F.col("cid").alias("loc_cid"), F.col("cntry").alias("loc_cntry"))
    joined = lookup_join(ci, demo, norm("cst_key"), norm("erp_cid"), "left", keep_place=True, **join_options)
    return lookup_join(joined, loc, norm("cst_key"), norm("loc_cid"), "left", **join_options)


def merged_gender() -> "F.Column":
    """CRM gender unless it is ``n/a``, then the ERP gender, then ``n/a``."""
    return prefer("cst_gndr", "erp_gen")


def dim_customers(
    ci: DataFrame, ca: DataFrame, cl: DataFrame, stats: dict | None = None, **join_options
) -> DataFrame:
    """Customer dimension: enriched customers numbered by id, country, birth date, gender."""
    rows = enriched_customers(ci, ca, cl, **join_options).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("loc_cntry").alias("country"),
        merged_gender().alias("gender"),
        F.col("cst_marital_status").alias("marital_status"),
        F.col("erp_bdate").alias("birth_date"),
        F.col("cst_create_date").alias("create_date"),
    )
    order = _ordered(rows.columns, ["customer_id", "country", "birth_date", "gender"])
    keyed = with_surrogate_key(rows, "customer_key", order, stats=stats)
    return keyed.select(*column_names(GOLD["dim_customers"]))


def dim_products(pi: DataFrame, pc: DataFrame, stats: dict | None = None, **join_options) -> DataFrame:
    """Product dimension: current versions with their category, numbered by id,
    start date and product number. Categories without products do not appear."""
    cats = pc.select(
        F.col("id").alias("cat_lookup_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
    )
    current = current_rows(pi, "prd_end_dt")
    rows = lookup_join(current, cats, norm("cat_id"), norm("cat_lookup_id"), "left", **join_options).select(
        F.col("prd_id").alias("product_id"),
        F.col("cat_id").alias("category_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        "category",
        "subcategory",
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = _ordered(rows.columns, ["product_id", "start_date", "product_number"])
    keyed = with_surrogate_key(rows, "product_key", order, stats=stats)
    return keyed.select(*column_names(GOLD["dim_products"]))


CUSTOMER_ATTRIBUTES = ["customer_number", "country", "gender", "marital_status"]
PRODUCT_ATTRIBUTES = ["product_number", "product_name", "category", "subcategory", "line"]


def _keyed_lines(
    sd: DataFrame,
    dc: DataFrame,
    dp: DataFrame,
    customer_columns: list[str],
    product_columns: list[str],
    customer_rows: int | None,
    product_rows: int | None,
    **join_options,
) -> DataFrame:
    """Silver order lines with the named columns of their customer and product rows."""
    customers = dc.select(F.col("customer_id").alias("dim_customer_id"), *customer_columns)
    if not customer_columns:
        # Only a customer with several rows changes anything: it repeats its lines.
        rows = F.count(F.lit(1)).alias("dim_rows")
        customers = customers.groupBy("dim_customer_id").agg(rows).where("dim_rows > 1")
        customers = customers.select("dim_customer_id", F.explode(F.sequence(F.lit(1), "dim_rows")).alias("dim_row"))
        customer_rows = None
    products = dp.select(F.col("product_number").alias("dim_product_number"), *product_columns)
    lookups = [
        (customers, F.col("sls_cust_id"), F.col("dim_customer_id"), customer_rows),
        (products, norm("sls_prd_key"), norm("dim_product_number"), product_rows),
    ]
    if len(product_columns) == 1:
        # A lone product key is shorter than the product number it replaces, so the lines are
        # already narrow when the larger customer side makes them move.
        lookups.reverse()
    lines = sd
    for dimension, line_key, dimension_key, rows in lookups:
        lines = lookup_join(
            lines, dimension, line_key, dimension_key, "left", right_rows=rows, hot_source=sd, **join_options
        )
    return lines


#: Bits of a customer id that tell apart the ids of one block.
_BLOCK_BITS = 6


def _block(customer_id: str) -> "F.Column":
    return F.shiftright(F.col(customer_id).cast("bigint"), _BLOCK_BITS)


def _place(customer_id: str) -> "F.Column":
    return F.col(customer_id).bitwiseAND(F.lit((1 << _BLOCK_BITS) - 1)).cast("tinyint")


def _key_blocks(dc: DataFrame) -> DataFrame:
    """The first key of every customer id, with up to 64 neighbouring ids in one row.

    Keys that follow the ids are close to each other within a block, so their distance from
    the block's first key is kept. That takes a tenth of the memory of one row per id.
    """
    first = dc.groupBy("customer_id").agg(F.min("customer_key").alias("key"))
    blocks = first.groupBy(_block("customer_id").alias("id_block")).agg(
        F.min("key").alias("block_key"), F.collect_list(F.struct(_place("customer_id").alias("place"), "key")).alias("ids")
    )
    distances = F.transform("ids", lambda i: F.struct(i["place"], (i["key"] - F.col("block_key")).cast("int")))
    return blocks.select("id_block", "block_key", F.map_from_entries(distances).alias("distances"))


def _lines_in_place(
    sd: DataFrame, dc: DataFrame, dp: DataFrame, product_rows: int | None, **join_options
) -> DataFrame:
    """Order lines with both keys, of a customer dimension too large to send to every task.

    Its keys follow the customer ids, so they are sent in blocks instead, and the lines need
    not move. The keys of a customer with several rows follow each other.
    """
    lines = _keyed_lines(sd, dc, dp, [], ["product_key"], None, product_rows, **join_options)
    lines = lookup_join(
        lines, _key_blocks(dc), _block("sls_cust_id"), F.col("id_block"), "left", hot_source=sd, **join_options
    )
    distance = F.col("distances")[_place("sls_cust_id")]
    return lines.withColumn("customer_key", F.col("block_key") + distance + F.coalesce("dim_row", F.lit(1)) - 1)


def fact_sales(
    sd: DataFrame,
    dc: DataFrame,
    dp: DataFrame,
    customer_rows: int | None = None,
    product_rows: int | None = None,
    numbered: bool = False,
    **join_options,
) -> DataFrame:
    """Sales fact: silver order lines with the dimensions' surrogate keys.

    Customers match on id, products on product number ignoring case and trailing
    spaces; a sale links to the current product version whatever its order date. A
    miss gives a NULL key and several matches give several rows. Known dimension
    row counts spare the lookups from counting them again. Set ``numbered`` if ``dc`` has
    the keys that ``dim_customers`` gave it, in the order of the ids: order lines then stay
    in place although there are many customers.
    """
    if numbered and (customer_rows or 0) > join_options.get("broadcast_rows", DEFAULT_BROADCAST_ROWS):
        with_both = _lines_in_place(sd, dc, dp, product_rows, **join_options)
    else:
        with_both = _keyed_lines(
            sd, dc, dp, ["customer_key"], ["product_key"], customer_rows, product_rows, **join_options
        )
    return with_both.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


STAR_COLUMNS = [
    "order_number", "order_date", "sales", "quantity", "price",
    "customer_number", "country", "gender", "marital_status",
    "product_number", "product_name", "category", "subcategory", "line",
]


def sales_star_from_lines(
    sd: DataFrame,
    dc: DataFrame,
    dp: DataFrame,
    keep_keys: bool = False,
    customer_rows: int | None = None,
    product_rows: int | None = None,
    **join_options,
) -> DataFrame:
    """The star built in the same two lookups as the fact.

    Surrogate keys are unique, so joining the fact back to the dimensions on them
    gives each fact row its own dimension row's attributes; carrying the attributes
    through the fact's lookups gives the same rows while computing and joining each
    dimension once.
    """
    keys = ["customer_key"] if keep_keys else []
    pkeys = ["product_key"] if keep_keys else []
    lines = _keyed_lines(
        sd, dc, dp, CUSTOMER_ATTRIBUTES + keys, PRODUCT_ATTRIBUTES + pkeys,
        customer_rows, product_rows, **join_options,
    ).select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *CUSTOMER_ATTRIBUTES,
        *PRODUCT_ATTRIBUTES,
        *([
            "customer_key", "product_key",
            F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
        ] if keep_keys else []),
    )
    return lines


def product_sales(
    sd: DataFrame,
    dc: DataFrame,
    dp: DataFrame,
    product_columns: list[str],
    product_rows: int | None = None,
    **join_options,
) -> DataFrame:
    """The fact's rows with the named columns of their product and none of their customer.

    The order lines then need not be moved to the customers, however many there are.
    """
    lines = _keyed_lines(sd, dc, dp, [], product_columns, None, product_rows, **join_options)
    return lines.select(
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales"),
        F.col("sls_quantity").alias("quantity"),
        *product_columns,
    )


def sales_star(
    fact: DataFrame,
    dc: DataFrame,
    dp: DataFrame,
    keep_keys: bool = False,
    customer_rows: int | None = None,
    product_rows: int | None = None,
    **join_options,
) -> DataFrame:
    """Every fact row with its customer and product attributes (NULL when a key is)."""
    customers = dc.select(
        F.col("customer_key").alias("dim_customer_key"),
        "customer_number", "country", "gender", "marital_status",
    )
    products = dp.select(
        F.col("product_key").alias("dim_product_key"),
        "product_number", "product_name", "category", "subcategory", "line",
    )
    star = lookup_join(
        fact, customers, F.col("customer_key"), F.col("dim_customer_key"), "left",
        right_rows=customer_rows, **join_options,
    )
    star = lookup_join(
        star, products, F.col("product_key"), F.col("dim_product_key"), "left",
        right_rows=product_rows, **join_options,
    )
    cols = STAR_COLUMNS + (["customer_key", "product_key", "shipping_date", "due_date"] if keep_keys else [])
    return star.select(*cols)
