"""Sales reports over the star schema.

Every summary groups the fact (or the star) directly: Spark aggregates each task's
rows before the shuffle, so only one partial row per group and task moves, and a
hot customer or product costs no more than any other group. Sums are bigint; a sum
over no values is NULL unless a report says 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import category_id, norm, product_number
from strata.operators.aggregate import distinct_count, line_count, sum_or_null, sum_or_zero, top_k
from strata.operators.joins import lookup_join
from strata.session import work_dir

#: Relative standard deviation asked of approximate distinct counts (well inside 5%).
APPROX_RSD = 0.01


def _month(c: str) -> "F.Column":
    return F.trunc(F.col(c), "month").alias("order_month")


def sales_summary(df: DataFrame, by: list, distinct: dict[str, str] | None = None) -> DataFrame:
    """Revenue, quantity and order lines of sales rows grouped ``by`` any columns.

    ``distinct`` maps output names to columns whose distinct non-NULL values are
    counted per group (such as buyers or orders).
    """
    extra = [distinct_count(c, name) for name, c in (distinct or {}).items()]
    return df.groupBy(*by).agg(sum_or_null("sales"), sum_or_null("quantity"), line_count(), *extra)


def revenue_by_category_country(star: DataFrame) -> DataFrame:
    """Revenue, quantity and order lines per product category and customer country."""
    return sales_summary(star, ["category", "country"])


def revenue_by_month(fact: DataFrame) -> DataFrame:
    """Revenue, quantity, lines, orders and buying customers per order month."""
    return sales_summary(fact, [_month("order_date")], {"orders": "order_number", "customers": "customer_key"})


def revenue_by_year_category(star: DataFrame) -> DataFrame:
    """Revenue and quantity per order year, category and subcategory."""
    return sales_summary(star, [F.year("order_date").alias("order_year"), "category", "subcategory"])


def revenue_by_product_line(star: DataFrame) -> DataFrame:
    """Revenue, quantity, lines and distinct products sold per product line."""
    return sales_summary(star, ["line"], {"products": "product_number"})


def revenue_by_country_gender(star: DataFrame) -> DataFrame:
    """Revenue per customer segment (country, gender, marital status) with buyer counts."""
    return sales_summary(star, ["country", "gender", "marital_status"], {"customers": "customer_number"})


def subcategory_revenue_share(star: DataFrame) -> DataFrame:
    """Each subcategory's revenue and its share of its category's revenue.

    The share window runs over one row per subcategory, never over sales rows.
    """
    totals = star.groupBy("category", "subcategory").agg(sum_or_zero("sales"))
    category_total = F.sum("total_sales").over(Window.partitionBy("category"))
    share = F.when(category_total != 0, F.col("total_sales") / category_total)
    return totals.withColumn("share", share.cast("double"))


def _attach(best: DataFrame, key: str, names: DataFrame, name_key: str) -> DataFrame:
    """Left-join the ``k`` ranked rows to their dimension attributes.

    The dimension is first cut down to the ranked keys by a semi join against the
    broadcast ranking (at most ``k`` rows), so it is never shuffled for ``k`` rows. Both
    joins read the ranking, so it is computed once and kept in the shared folder.
    """
    work_dir(best.sparkSession)
    best = best.checkpoint()
    wanted = F.broadcast(best.select(F.col(key).alias("__wanted")))
    names = names.join(wanted, names[name_key] == wanted["__wanted"], "left_semi")
    return best.join(names, best[key] == names[name_key], "left")


def top_customers_by_revenue(fact: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest sales (ties to the smaller key)."""
    per_customer = (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(sum_or_zero("sales"), distinct_count("order_number", "orders"))
    )
    best = top_k(per_customer, k, [F.col("total_sales").desc(), F.col("customer_key").asc()])
    names = customers.select(
        F.col("customer_key").alias("dim_customer_key"),
        "customer_number", "first_name", "last_name", "country",
    )
    joined = _attach(best, "customer_key", names, "dim_customer_key")
    return joined.select(
        "rank", "customer_key", "customer_number", "first_name", "last_name", "country",
        "total_sales", "orders",
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest sales (ties to the smaller key)."""
    per_product = (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(sum_or_zero("sales"), sum_or_zero("quantity"))
    )
    best = top_k(per_product, k, [F.col("total_sales").desc(), F.col("product_key").asc()])
    names = products.select(
        F.col("product_key").alias("dim_product_key"),
        "product_number", "product_name", "category", "subcategory",
    )
    joined = _attach(best, "product_key", names, "dim_product_key")
    return joined.select(
        "rank", "product_key", "product_number", "product_name", "category", "subcategory",
        "total_sales", "total_quantity",
    )


def customer_order_summary(fact: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue, quantity, first and last order date."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            distinct_count("order_number", "orders"),
            line_count(),
            sum_or_null("sales"),
            sum_or_null("quantity"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """Per order number (exact; NULL is one group): lines, products, quantity, revenue, date."""
    return fact.groupBy("order_number").agg(
        line_count(),
        distinct_count("product_key", "distinct_products"),
        sum_or_null("quantity"),
        sum_or_null("sales"),
        F.min("order_date").alias("order_date"),
    )


def shipping_lead_time_by_month(fact: DataFrame) -> DataFrame:
    """Days from order to shipment per order month, and shipments dated before the order."""
    days = F.datediff("shipping_date", "order_date")
    return (
        fact.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
        .groupBy(_month("order_date"))
        .agg(
            line_count("lines"),
            F.avg(days).cast("double").alias("avg_days"),
            F.min(days).alias("min_days"),
            F.max(days).alias("max_days"),
            F.count(F.when(F.col("shipping_date") < F.col("order_date"), 1)).alias("early_lines"),
        )
    )


def late_shipments(fact: DataFrame) -> DataFrame:
    """Order lines shipped after their due date, with the days late."""
    return fact.where(F.col("shipping_date") > F.col("due_date")).select(
        "order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
        F.datediff("shipping_date", "due_date").alias("days_late"),
    )


def _unsold(dimension: DataFrame, fact: DataFrame, key: str, columns: list[str]) -> DataFrame:
    work_dir(fact.sparkSession)
    # The lookup counts the sold keys before it joins them; kept, they are derived once.
    sold = fact.select(F.col(key).alias("sold_key")).where(F.col("sold_key").isNotNull()).distinct().checkpoint()
    return lookup_join(dimension, sold, F.col(key), F.col("sold_key"), "left_anti").select(*columns)


def products_without_sales(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Current products that appear in no sale."""
    return _unsold(
        products, fact, "product_key",
        ["product_key", "product_number", "product_name", "category", "start_date"],
    )


def customers_without_sales(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Dimension customers that appear in no sale."""
    return _unsold(
        customers, fact, "customer_key",
        ["customer_key", "customer_id", "customer_number", "country", "create_date"],
    )


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A quick look at ``n`` rows, in no promised order."""
    return df.limit(n)


def approx_distinct_buyers_by_month(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Exact lines and an approximate count of distinct buying customers per month."""
    return fact.groupBy(_month("order_date")).agg(
        line_count(),
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"),
    )


def approx_key_cardinality(tables: dict[str, tuple[DataFrame, list[str]]], rsd: float = APPROX_RSD) -> DataFrame:
    """Exact row and NULL counts and approximate distinct counts of key columns.

    ``tables`` maps a table name to its frame and the columns to profile. Each table
    is scanned once, reading only those columns.
    """
    frames = []
    for table, (df, columns) in tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in columns:
            aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"__nulls_{c}"))
            aggs.append(F.approx_count_distinct(c, rsd).alias(f"__approx_{c}"))
        stats = df.agg(*aggs)
        stacked = F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__nulls_{c}").alias("null_count"),
                F.col(f"__approx_{c}").cast("double").alias("approx_distinct"),
            )
            for c in columns
        ]))
        frames.append(
            stats.select(F.lit(table).alias("table_name"), F.col("__rows").alias("row_count"), stacked)
            .select("table_name", "column_name", "row_count", "null_count", "approx_distinct")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def sales_by_product_version(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product version, attributing each sale to the version valid on its
    order date.

    The gold fact links every sale to the current version; this report instead
    looks up, for each silver order line, the silver product version whose number
    matches (ignoring case and trailing spaces) and whose validity period (start
    date to end date, an open end meaning current) contains the order date. Lines
    without an order date or without a covering version form the group whose
    version columns are NULL. A number held by several products counts a line once
    for each.
    """
    versions = products.select(
        "prd_id", F.col("prd_key").alias("product_number"), "cat_id", "prd_start_dt", "prd_end_dt",
    )
    covers = (F.col("prd_start_dt") <= F.col("sls_order_dt")) & (
        F.col("prd_end_dt").isNull() | (F.col("sls_order_dt") <= F.col("prd_end_dt"))
    )
    dated = sales.where(F.col("sls_order_dt").isNotNull()).select(
        "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
    )
    matched = lookup_join(
        dated, versions, norm("sls_prd_key"), norm("product_number"), "left", condition=covers,
    )
    undated = sales.where(F.col("sls_order_dt").isNull()).select(
        "sls_sales", "sls_quantity",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("prd_id", "bigint"), ("product_number", "string"), ("cat_id", "string"),
            ("prd_start_dt", "date"), ("prd_end_dt", "date"),
        )],
    )
    lines = matched.select(
        "prd_id", "product_number", "cat_id", "prd_start_dt", "prd_end_dt", "sls_sales", "sls_quantity"
    ).unionByName(undated)
    return lines.groupBy("prd_id", "product_number", "cat_id", "prd_start_dt", "prd_end_dt").agg(
        line_count(), sum_or_null("sls_sales", "total_sales"), sum_or_null("sls_quantity", "total_quantity")
    )


def product_version_history(versions: DataFrame) -> DataFrame:
    """Every product version with its validity period, for auditing the end dates.

    ``versions`` are bronze product rows with derived end dates
    (``silver.product_versions``). Columns: prd_id, the raw prd_key, product_number
    and cat_id as silver splits it, start_date, end_date, is_current (no end date)
    and valid_days, the days from start to end inclusive (NULL while current,
    zero or less when a version ends before it starts).
    """
    start = F.col("prd_start_dt").cast("date")
    return versions.select(
        "prd_id",
        "prd_key",
        product_number("prd_key").alias("product_number"),
        category_id("prd_key").alias("cat_id"),
        start.alias("start_date"),
        F.col("prd_end_dt").alias("end_date"),
        F.col("prd_end_dt").isNull().alias("is_current"),
        (F.datediff("prd_end_dt", start) + 1).alias("valid_days"),
    )


def customer_retention(fact: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many buy in each later month.

    Rows without a customer or an order date don't count. Returns cohort_month (first day),
    months_since, cohort_size, customers and retention, their share of the cohort.
    """
    month = F.trunc("order_date", "month")
    # A customer's months are few, so they travel together and need no join with the first.
    months = (
        fact.where("customer_key IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("customer_key")
        .agg(F.collect_set(month).alias("months"))
        .select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    )
    later = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    bought = months.groupBy("cohort_month", later).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return bought.select(
        "cohort_month",
        "months_since",
        size.alias("cohort_size"),
        "customers",
        (F.col("customers") / size).alias("retention"),
    )


def gross_margin_by_product(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Each sold product's sales against its present cost.

    Fact rows without a product, sales or quantity don't count. margin is what sales leave
    after cost and may be negative; margin_share is its part of the sales, NULL without any.
    """
    sold = (
        fact.where("product_key IS NOT NULL AND sales IS NOT NULL AND quantity IS NOT NULL")
        .groupBy(F.col("product_key").alias("sold_key"))
        .agg(sum_or_zero("quantity"), sum_or_zero("sales"))
    )
    cost = F.col("total_quantity") * F.col("cost")
    margin = F.col("total_sales") - F.col("total_cost")
    return (
        sold.join(dim_products, F.col("sold_key") == F.col("product_key"))
        .withColumn("total_cost", cost)
        .withColumn("margin", margin)
        .select(
            "product_id", "product_number", "product_name", "category", "subcategory",
            "total_quantity", "total_sales", "total_cost", "margin",
            F.try_divide("margin", "total_sales").alias("margin_share"),
        )
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, and how much more often than chance.

    ``sales`` are raw order lines. Products are told apart ignoring case and trailing spaces
    and count once per order. Returns product_a and product_b (in that order), orders_together,
    orders_a, orders_b and lift, the shared orders relative to what chance would give.
    """
    baskets = (
        sales.where("sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL")
        .groupBy("sls_ord_num")
        .agg(F.sort_array(F.collect_set(norm("sls_prd_key"))).alias("products"))
    )
    orders = baskets.count()
    products = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    sold = products.groupBy("product_a").agg(line_count("orders_a"))
    # A basket is laid out product by product, so a large one never becomes one large row.
    others = F.slice("products", F.col("place") + 2, F.size("products"))
    pairs = (
        products.select("product_a", F.explode(others).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(line_count("orders_together"))
    )
    by_b = sold.select(F.col("product_a").alias("sold_b"), F.col("orders_a").alias("orders_b"))
    by_a = sold.select(F.col("product_a").alias("sold_a"), "orders_a")
    counted = lookup_join(pairs, by_a, F.col("product_a"), F.col("sold_a"), "inner")
    counted = lookup_join(counted, by_b, F.col("product_b"), F.col("sold_b"), "inner")
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together").cast("double") * orders / chance).alias("lift"),
    )
