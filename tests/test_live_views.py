"""Gold views follow the silver tables that they are defined over."""

from collections import Counter

from conftest import data_folder
from strata.plans import live_views, loads
from strata.plans.jobs import landing_lines
from strata.plans.warehouse import Warehouse
from strata.sources.store import TableStore


def assert_views_show_silver(spark, store):
    fresh = Warehouse(silver_tables=lambda t: store.table("silver", t))
    for name in loads.GOLD_TABLES:
        shown, expected = spark.table(store.view_name("gold", name)), getattr(fresh, name)
        assert shown.columns == expected.columns
        assert Counter(map(tuple, shown.collect())) == Counter(map(tuple, expected.collect())), name


def test_views_defined_once_show_every_later_load(spark, scratch, monkeypatch):
    # Small buckets, so that numbering has to continue from one to the next.
    monkeypatch.setattr(live_views, "IDS_PER_BUCKET", 7)
    store = TableStore(spark, scratch)
    loads.warehouse_setup(store)
    live_views.define_gold_views(store)
    assert spark.table(store.view_name("gold", "fact_sales")).isEmpty()
    folder = data_folder("odd")
    loads.attach_bronze(store, folder)
    loads.load_silver(store)
    assert_views_show_silver(spark, store)
    loads.load_bronze(store, landing_lines(spark, folder), "batch_0001")
    loads.load_silver(store)
    assert_views_show_silver(spark, store)
