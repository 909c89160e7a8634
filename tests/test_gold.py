"""Star schema rules on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F

from plans import plan_text
from strata.operators.joins import lookup_join
from strata.plans import checks, corrections, gold, loads, reports, silver
from strata.plans.warehouse import Warehouse
from strata.schemas import SOURCE_ORDER
from strata.sources.store import TableStore

CUSTOMER = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
PRODUCT = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)
SALES = (
    "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
    "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
)


def _warehouse(spark):
    day = dt.date(2020, 1, 1)
    start = dt.datetime(2020, 1, 1)
    tables = {
        "crm_cust_info": spark.createDataFrame(
            [(1, "aw1 ", "A", "B", "S", "n/a", day), (2, "AW2", "C", "D", "M", "M", day),
             (3, "AW3", "E", "F", "M", "F", day)],
            CUSTOMER,
        ),
        "erp_cust_az12": spark.createDataFrame([("NASAW1", day, "Female")], "cid string, bdate date, gen string"),
        "erp_loc_a101": spark.createDataFrame(
            [("AW-1", "DE"), ("AW-2", "US"), ("AW-2", "France")], "cid string, cntry string"
        ),
        "crm_prd_info": spark.createDataFrame(
            [(10, "XA-YB-Q-1", "n1", 1, "M", start, None), (11, "XC-YD-Q-1", "n2", 2, "R", start, None)],
            PRODUCT,
        ),
        "erp_px_cat_g1v2": spark.createDataFrame(
            [("XA_YB", "Cat", "Sub", "Yes")], "id string, cat string, subcat string, maintenance string"
        ),
        "crm_sales_details": spark.createDataFrame(
            [("SO1", "q-1 ", 1, 20200105, 20200106, 20200110, 10, 1, 10), ("SO2", "P-9", 99, 0, 0, 0, 5, 1, 5)],
            SALES,
        ),
    }
    return Warehouse(tables.__getitem__, "2026-01-01 00:00:00")


def test_keys_match_ignoring_case_and_trailing_spaces(spark):
    w = _warehouse(spark)
    rows = {r.customer_id: r for r in w.dim_customers.collect() if r.customer_id == 1}
    assert rows[1].country == "Germany" and rows[1].gender == "Female" and rows[1].birth_date == dt.date(2020, 1, 1)


def test_repeated_locations_give_repeated_members_and_none_gives_null(spark):
    w = _warehouse(spark)
    by_id = {}
    for r in w.dim_customers.collect():
        by_id.setdefault(r.customer_id, []).append(r.country)
    assert sorted(by_id[2]) == ["France", "United States"]
    assert by_id[3] == [None]
    assert sorted(r.customer_key for r in w.dim_customers.collect()) == [1, 2, 3, 4]
    fanout = {r.natural_key: r.row_count for r in checks.check_join_fanout(w).collect()}
    assert fanout == {"2": 2, "Q-1": 2}


def test_a_shared_product_number_links_a_sale_to_both_products(spark):
    w = _warehouse(spark)
    fact = w.fact_sales.collect()
    so1 = [r for r in fact if r.order_number == "SO1"]
    assert len(so1) == 2 and {r.product_key for r in so1} == {1, 2}
    so2 = [r for r in fact if r.order_number == "SO2"]
    assert so2[0].customer_key is None and so2[0].product_key is None and so2[0].order_date is None
    categories = {r.product_id: r.category for r in w.dim_products.collect()}
    assert categories == {10: "Cat", 11: None}
    assert {r.order_number for r in checks.check_star_integrity(w).collect()} == {"SO2"}


def test_star_carries_each_rows_own_attributes(spark):
    w = _warehouse(spark)
    star = sorted((r.order_number, r.product_name, r.country) for r in w.sales_star.collect())
    assert star == [("SO1", "n1", "Germany"), ("SO1", "n2", "Germany"), ("SO2", None, None)]
    again = gold.sales_star(w.fact_sales, w.dim_customers, w.dim_products)
    assert sorted((r.order_number, r.product_name, r.country) for r in again.collect()) == star
    assert silver.STANDARD_AS_OF == "2026-01-01 00:00:00"


def test_lines_get_their_product_key_before_they_move_to_large_customers(spark):
    lines = spark.createDataFrame([("SO1", "P1", 1)], "sls_ord_num string, sls_prd_key string, sls_cust_id bigint")
    for column in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"):
        lines = lines.withColumn(column, F.lit(None).cast("int"))
    customers = spark.createDataFrame([(5, 1), (6, 2), (7, 3)], "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(8, "p1 ")], "product_key bigint, product_number string")
    fact = gold.fact_sales(lines, customers, products, broadcast_rows=1)
    assert [(r.customer_key, r.product_key) for r in fact.collect()] == [(5, 8)]
    joins = [line for line in plan_text(fact, "simple").splitlines() if "Join" in line]
    assert "__lookup_lsalt" in joins[0]
    assert "__lookup_lsalt" not in joins[-1]


def test_lines_stay_in_place_when_a_large_customer_dimension_gives_only_its_keys(spark):
    ids = [-70, -1, 5, 5, 5, 6, 63, 64, 200]
    customers = spark.createDataFrame(list(enumerate(ids, 1)), "customer_key bigint, customer_id bigint")
    products = spark.createDataFrame([(8, "p1 "), (9, "P2"), (10, "p2")], "product_key bigint, product_number string")
    lines = spark.createDataFrame(
        [(f"SO{i}", "P2" if i == 6 else "P1", i) for i in [-70, -1, 5, 6, 7, 63, 64, 65, 200, 9000, None]],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint",
    )
    for column in ("sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_sales", "sls_quantity", "sls_price"):
        lines = lines.withColumn(column, F.lit(None).cast("int"))
    options = {"customer_rows": 9, "product_rows": 3}
    moved = gold.fact_sales(lines, customers, products, broadcast_rows=5, **options)
    placed = gold.fact_sales(lines, customers, products, broadcast_rows=5, numbered=True, **options)
    assert placed.schema == moved.schema
    assert sorted(map(str, placed.collect())) == sorted(map(str, moved.collect()))
    assert placed.where("order_number = 'SO5'").count() == 3
    assert "__lookup_lsalt" in plan_text(moved)
    assert "__lookup_lsalt" not in plan_text(placed)
    shuffled = gold.fact_sales(lines, customers, products, broadcast_rows=0, hot_rows=2, numbered=True, **options)
    assert sorted(map(str, shuffled.collect())) == sorted(map(str, moved.collect()))


def test_the_fact_of_a_warehouse_with_many_customers_leaves_lines_in_place(spark):
    expected = sorted(map(str, _warehouse(spark).fact_sales.collect()))
    w = _warehouse(spark)
    w.join_options = {"broadcast_rows": 2}
    assert sorted(map(str, w.fact_sales.collect())) == expected
    best = reports.top_customers_by_revenue(w.fact_sales, w.dim_customers)
    assert [(r.customer_number, r.total_sales, r.orders) for r in best.collect()] == [("aw1 ", 20, 1)]
    assert "__lookup_lsalt" not in plan_text(w.fact_sales)


def test_a_changed_rule_publishes_gold_again_with_lines_in_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(gold, "DEFAULT_BROADCAST_ROWS", 2)
    monkeypatch.setitem(lookup_join.__kwdefaults__, "broadcast_rows", 2)
    plans, stage = [], TableStore.stage

    def noted(store, layer, table, df, **options):
        if table == "fact_sales":
            plans.append(plan_text(df))
        return stage(store, layer, table, df, **options)

    monkeypatch.setattr(TableStore, "stage", noted)
    w, store = _warehouse(spark), TableStore(spark, scratch)
    for table in SOURCE_ORDER:
        store.replace("bronze", table, w.bronze(table))
    loads.load_silver(store, silver.STANDARD_AS_OF)
    loads.publish_gold(store)
    moved = corrections.relabel_countries(store, {"FRANCE": "Gaul"}, silver.STANDARD_AS_OF)
    assert {tuple(r) for r in moved.collect()} == {
        ("Germany", 1, 1, 20, 20), ("United States", 1, 1, 0, 0), ("France", 1, 0, 0, 0), ("Gaul", 0, 1, 0, 0),
        (None, 1, 1, 0, 0),
    }
    assert len(plans) == 2 and not [plan for plan in plans if "__lookup_lsalt" in plan]


def test_lines_stay_in_place_when_no_column_of_a_large_customer_dimension_is_asked_for(spark):
    lines = spark.createDataFrame(
        [("P1", 1, 7), ("P1", 2, 5), ("P2", 9, 3), (None, None, 2)],
        "sls_prd_key string, sls_cust_id bigint, sls_sales int",
    )
    for column in ("sls_order_dt", "sls_quantity"):
        lines = lines.withColumn(column, F.lit(None).cast("int"))
    # Customer 2 has three rows, so its line counts three times.
    customers = spark.createDataFrame([(1,), (2,), (2,), (2,), (3,), (None,), (None,)], "customer_id bigint")
    products = spark.createDataFrame([("p1 ", "A")], "product_number string, category string")
    sales = gold.product_sales(lines, customers, products, ["category"], broadcast_rows=4)
    assert sorted((r.sales, r.category) for r in sales.collect()) == [
        (2, None), (3, None), (5, "A"), (5, "A"), (5, "A"), (7, "A"),
    ]
    assert "__lookup_lsalt" not in plan_text(sales)


def test_customers_are_shuffled_once_for_both_of_their_lookups(spark):
    customers = spark.createDataFrame([(1, "K1"), (2, "k2 "), (3, None), (4, "K4")], "cst_id bigint, cst_key string")
    births = spark.createDataFrame([("k1", None, "F"), ("K2", None, "M")], "cid string, bdate date, gen string")
    places = spark.createDataFrame([("K1", "X"), ("K1", "Y"), ("K4", "Z"), (None, "N")], "cid string, cntry string")
    expected = [(1, "F", "X"), (1, "F", "Y"), (2, "M", None), (3, None, None), (4, None, "Z")]
    for hot_rows in (1_000_000, 2, 1):
        joined = gold.enriched_customers(customers, births, places, broadcast_rows=0, hot_rows=hot_rows)
        rows = sorted(((r.cst_id, r.erp_gen, r.loc_cntry) for r in joined.collect()), key=str)
        assert rows == expected, hot_rows
        assert not [c for c in joined.columns if c.startswith("__")]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = plan_text(gold.enriched_customers(customers, births, places, broadcast_rows=0), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 3


def test_the_fact_stays_in_place_when_its_keys_are_matched_with_large_dimensions(spark, monkeypatch):
    monkeypatch.setitem(lookup_join.__kwdefaults__, "broadcast_rows", 2)

    class Star:
        shared_fact = spark.createDataFrame(
            [(1, 1), (2, 9), (None, 3), (3, None), (3, 2)], "customer_key bigint, product_key bigint"
        )
        dim_customers = spark.range(1, 5).withColumnRenamed("id", "customer_key")
        dim_products = spark.range(1, 5).withColumnRenamed("id", "product_key")

    broken = checks.check_star_integrity(Star)
    assert {tuple(r) for r in broken.collect()} == {(2, 9), (None, 3), (3, None)}
    assert "SortMergeJoin" not in plan_text(broken)


def test_the_quality_report_keeps_only_the_keys_of_a_fact_with_large_dimensions(spark):
    w = _warehouse(spark)
    w.join_options = {"broadcast_rows": 1}
    violations = {r.check_name: r.violations for r in checks.quality_report(w).collect()}
    assert violations["check_star_integrity"] == checks.check_star_integrity(_warehouse(spark)).count() == 1
    assert w.shared_fact_keys.columns == ["customer_key", "product_key"]
    assert "shared_fact" not in vars(w)


def test_best_products_are_ranked_once(spark):
    fact = spark.createDataFrame([(1, 5, 1), (2, 9, 1), (2, 1, 1)], "product_key bigint, sales int, quantity int")
    products = spark.createDataFrame(
        [(1, "P1", "One", "A", "B"), (2, "P2", "Two", "A", "B")],
        "product_key bigint, product_number string, product_name string, category string, subcategory string",
    )
    best = reports.top_products_by_revenue(fact, products, k=1)
    assert [(r["rank"], r.product_number, r.total_sales) for r in best.collect()] == [(1, "P2", 10)]
    assert "Aggregate" not in plan_text(best)


def test_sold_products_are_derived_once(spark):
    fact = spark.createDataFrame([(1,), (1,), (None,)], "product_key bigint")
    products = spark.createDataFrame(
        [(1, "P1", "One", "A", None), (2, "P2", "Two", "A", None)],
        "product_key bigint, product_number string, product_name string, category string, start_date date",
    )
    unsold = reports.products_without_sales(products, fact)
    assert [r.product_key for r in unsold.collect()] == [2]
    assert "Aggregate" not in plan_text(unsold)
