"""Every job with an SQL statement gives the rows DuckDB computes from the same tables."""

import pytest

import oracle
from conftest import data_folder
from strata import sql
from strata.plans import jobs
from strata.schemas import SOURCE_ORDER

JOBS = [name for name in sql.names() if callable(getattr(jobs, name, None))]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_folder(request.param)


@pytest.fixture(scope="module")
def duck(spark, folder):
    connection = oracle.connect(folder)
    connection.register("silver_products", jobs.silver_products(spark, folder).toArrow())
    return connection


def test_approximate_counts_stay_within_five_percent(spark, duck, folder):
    exact = dict(duck.execute(
        "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) "
        f"FROM ({sql.statement('fact_sales')}) f GROUP BY 1"
    ).fetchall())
    for r in jobs.approx_distinct_buyers_by_month(spark, folder).collect():
        assert abs(r.approx_customers - exact[r.order_month]) <= 0.05 * exact[r.order_month]
    for r in jobs.approx_key_cardinality(spark, folder).collect():
        want = duck.execute(f"SELECT count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchall()[0][0]
        assert abs(r.approx_distinct - want) <= 0.05 * want


def test_preview_rows_come_from_the_fact(spark, duck, folder):
    rows = oracle.rows_of_spark(jobs.preview_rows(spark, folder, 5))
    fact = set(oracle.rows_of_duck(duck, sql.statement("fact_sales")))
    assert len(rows) == 5 and all(r in fact for r in rows)


def test_shuffled_lookups_give_the_same_gold_tables(spark, folder, duck):
    from strata.plans import reports
    from strata.plans.warehouse import Warehouse

    # Lookups forced off broadcast, with a low bar for hot keys, as on a large cluster.
    w = Warehouse.from_folder(spark, folder, join_options={"broadcast_rows": 0, "hot_rows": 50})
    frames = {
        "dim_customers": w.dim_customers,
        "dim_products": w.dim_products,
        "fact_sales": w.fact_sales,
        "sales_star": w.sales_star,
        "revenue_by_category_country": reports.revenue_by_category_country(w.sales_star),
    }
    for name, df in frames.items():
        oracle.assert_same(df, duck, sql.statement(name))


def test_load_audit_logs_every_table(spark, folder, scratch):
    log = jobs.load_audit(spark, folder, root=scratch).collect()
    by_layer = {}
    for r in log:
        by_layer.setdefault(r.layer, []).append(r)
    tables = {layer: {r.table_name for r in rows} for layer, rows in by_layer.items()}
    # The row without a table holds the duration of the whole batch.
    assert tables["silver"] == tables["bronze"] == {*SOURCE_ORDER, None}
    assert tables["gold"] == {"dim_customers", "dim_products", "fact_sales", None}
    seconds = {r.table_name: r.seconds for r in by_layer["gold"]}
    assert sum(s for t, s in seconds.items() if t) <= seconds[None]
    assert all(r.status == "loaded" and r.seconds >= 0 and r.error is None for r in log)
    bronze = {r.table_name: r for r in by_layer["bronze"]}
    assert all(bronze[t].rows_written is not None and bronze[t].rows_rejected is not None for t in bronze)
