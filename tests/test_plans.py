"""Physical plans stay in the JVM, avoid cross products and push work to the scan."""

import pytest

from conftest import data_folder
from plans import plan_text
from strata.plans import jobs
from strata.plans.warehouse import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
CROSS_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

QUERIES = [
    "silver_customers", "silver_products", "silver_sales", "dim_customers", "dim_products", "fact_sales",
    "sales_star", "revenue_by_category_country", "revenue_by_month", "top_customers_by_revenue",
    "order_totals", "check_orphans", "check_star_integrity", "check_field_lengths", "landing_manifest",
    "quarantine_bad_lines", "csv_load_sales", "reconcile_layer_counts",
]


@pytest.fixture(scope="module")
def folder():
    return data_folder("sf0.001")


@pytest.mark.parametrize("name", QUERIES)
def test_no_python_and_no_cross_product(spark, folder, name):
    text = plan_text(getattr(jobs, name)(spark, folder))
    for node in PYTHON_NODES + CROSS_NODES:
        assert node not in text, f"{name}: {node}"


def test_latest_row_is_combined_before_the_shuffle(spark, folder):
    text = plan_text(jobs.silver_customers(spark, folder))
    assert "partial_min" in text


def test_filters_and_columns_reach_the_scan(spark, folder):
    text = plan_text(jobs.inspect_key(spark, folder))
    assert "PushedFilters: [IsNotNull(cst_id), EqualTo(cst_id,11000)]" in text
    text = plan_text(jobs.check_future_date(spark, folder))
    assert "ReadSchema: struct<bdate:date>" in text


def test_views_answer_sql(spark, folder):
    w = Warehouse.from_folder(spark, folder)
    names = w.register_views("t_")
    assert "t_fact_sales" in names
    total = spark.sql("SELECT count(*) FROM t_fact_sales").first()[0]
    assert total == w.fact_sales.count()
