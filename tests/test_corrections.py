"""Changes to a loaded warehouse, compared with building everything afresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from strata.plans import corrections, gold, jobs, loads, silver
from strata.plans.customer_history import TABLE as HISTORY
from strata.plans.customer_history import merge_customers
from strata.plans.forecast import forecast_revenue
from strata.schemas import GOLD, SOURCE_ORDER
from strata.sources import landing
from strata.sources.store import TableStore


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


def counted(df):
    return sorted(map(repr, df.groupBy(*df.columns).count().collect()))


def test_added_sales_equal_a_fresh_fact(spark, folder, scratch):
    result = jobs.gold_incremental_refresh(spark, folder, root=scratch)
    store = TableStore.open(spark, scratch)
    source = landing.SOURCES["crm_sales_details"]
    lines = jobs.landing_lines(spark, folder).where(F.col("file_name") == f"batch_0001{source.suffix}")
    new = landing.good_rows(lines, source).drop("file_name", "line_no")
    bronze = jobs.warehouse(spark, folder).bronze("crm_sales_details")
    dimensions = [store.table("gold", name) for name in ("dim_customers", "dim_products")]
    fresh = gold.fact_sales(silver.silver_sales(bronze.unionByName(new)), *dimensions)
    assert counted(store.table("gold", "fact_sales")) == counted(fresh)
    assert len(store.paths("gold", "fact_sales")) == 2
    added = gold.fact_sales(silver.silver_sales(new), *dimensions)
    month = F.trunc("order_date", "month")
    total = {r[0]: r[1:] for r in fresh.groupBy(month).agg(F.count(F.lit(1)), F.sum("sales")).collect()}
    part = {r[0]: r[1:] for r in added.groupBy(month).agg(F.count(F.lit(1)), F.sum("sales")).collect()}
    assert {r.order_month: (r.order_lines, r.total_sales) for r in result.collect()} == total
    assert {r.order_month: (r.new_lines, r.new_sales) for r in result.collect()} == {
        m: part.get(m, (0, None)) for m in total
    }


def test_erased_customers_leave_every_layer(spark, folder, scratch):
    counts = {(r.layer, r.table_name): (r.rows_before, r.rows_after) for r in jobs.erase_customers(spark, folder, root=scratch).collect()}
    assert len(counts) == 16
    assert counts["bronze", "crm_sales_details"][0] == counts["bronze", "crm_sales_details"][1]
    customers = [r.asDict() for r in jobs.warehouse(spark, folder).bronze("crm_cust_info").collect()]
    gone = [r for r in customers if r["cst_id"] is not None and r["cst_id"] % 10 == 0]
    keys = {r["cst_key"].rstrip(" ").upper() for r in gone if (r["cst_key"] or "").strip(" ")}
    assert counts["bronze", "crm_cust_info"] == (len(customers), len(customers) - len(gone))
    bad = [r.line for r in landing.bad_lines(jobs.landing_lines(spark, folder)).collect()]
    kept = [line for line in bad if not any(key in line.replace("-", "").upper() for key in keys)]
    assert counts["quarantine", "quarantine"] == (len(bad), len(kept))
    store = TableStore.open(spark, scratch)
    for table in ("erp_cust_az12", "erp_loc_a101"):
        left = {r.cid.rstrip(" ").upper() for r in store.table("silver", table).collect() if r.cid}
        every = [r.cid for r in jobs.warehouse(spark, folder).silver(table).collect()]
        assert not left & keys
        assert counts["bronze", table][1] == sum(cid is None or cid.rstrip(" ").upper() not in keys for cid in every)
    # Only the versions that tables read are left on storage.
    for layer, table in [("bronze", "crm_cust_info"), ("silver", "erp_loc_a101"), ("gold", "dim_customers")]:
        found = spark.read.format("binaryFile").load(f"{scratch}/{layer}/{table}/*").select("path").collect()
        assert {r.path.rsplit("/", 1)[0].removeprefix("file:") for r in found} == set(store.paths(layer, table))
    ids = spark.createDataFrame([(r["cst_id"],) for r in gone], "id long")
    again = corrections.erase_customers(store, ids, silver.STANDARD_AS_OF).collect()
    assert all(r.rows_before == r.rows_after for r in again)


def test_erased_customers_keep_only_their_keys_in_the_history(spark, scratch):
    # Two made-up customers, one of whom is erased.
    store = TableStore(spark, scratch)
    loads.warehouse_setup(store)
    rows = [(10, "AW10", "Ann", "Lee", "S", "F", dt.date(2024, 1, 1)), (11, "AW11", "Bo", "Ng", "M", "M", None)]
    people = spark.createDataFrame(rows, store.table("bronze", "crm_cust_info").schema)
    store.replace("bronze", "crm_cust_info", people)
    merge_customers(store, people, "b1")
    corrections.erase_customers(store, spark.createDataFrame([(10,)], "id int"))
    found = store.table(*HISTORY).orderBy("customer_key").select("customer_key", "customer_id", "first_name").collect()
    assert [tuple(r) for r in found] == [(1, 10, None), (2, 11, "Bo")]


def test_changed_country_rule_moves_customers_and_nothing_else(spark, folder, scratch):
    rows = jobs.reprocess_changed_rule(spark, folder, root=scratch).collect()
    assert sum(r.customers_before for r in rows) == sum(r.customers_after for r in rows)
    assert sum(r.sales_before for r in rows) == sum(r.sales_after for r in rows)
    labels = {**jobs.FURTHER_COUNTRIES}
    moved = {}
    for r in rows:
        country = labels.get((r.country or "").upper(), r.country)
        customers, sales = moved.get(country, (0, 0))
        moved[country] = (customers + r.customers_before, sales + r.sales_before)
    assert {r.country: (r.customers_after, r.sales_after) for r in rows if r.customers_after} == moved
    store = TableStore.open(spark, scratch)
    versions = {t: store.version("silver", t) for t in SOURCE_ORDER}
    same = corrections.relabel_countries(store, jobs.FURTHER_COUNTRIES, silver.STANDARD_AS_OF).collect()
    assert all((r.customers_before, r.sales_before) == (r.customers_after, r.sales_after) for r in same)
    assert {t for t in SOURCE_ORDER if store.version("silver", t) != versions[t]} == {"erp_loc_a101"}


def test_forecast_continues_a_trend_times_a_season(spark):
    # Made-up sales: "a" grows with a season over 40 months, "b" has 14 months, NULL has 2.
    season = [3, 1, 2, 1, 1, 4, 1, 2, 1, 1, 1, 6]

    def month(back):
        place = 2026 * 12 - back
        return dt.date(place // 12, place % 12 + 1, 17)

    def line(back):
        return (1000 - 10 * back) * season[-back % 12]

    sales = [(1, month(back), line(back)) for back in range(1, 41)]
    sales += [(2, month(back), back) for back in (14, 12, 3)] + [(3, month(2), 8), (3, month(1), None)]
    sales += [(1, month(-3), 10**6), (None, month(2), 5), (1, None, 5)]
    fact = spark.createDataFrame(sales, "product_key long, order_date date, sales int")
    products = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "unsold")], "product_key long, category string")
    assert {"product_key", "order_date"} <= {c.split()[0] for c in GOLD["fact_sales"].split(", ")}
    found = {(r.category, r.month): (r.last_year_sales, r.forecast) for r in forecast_revenue(fact, products, "2026-01-01").collect()}
    assert len(found) == 36
    for ahead in range(12):
        day = month(-ahead).replace(day=1)
        last, expected = found["a", day]
        assert last == line(12 - ahead) and expected == pytest.approx(line(-ahead))
        assert found["b", day] == ({0: 12, 9: 3}.get(ahead, 0),) * 2
        assert found[None, day] == ({10: 8}.get(ahead, 0), 4.0)
