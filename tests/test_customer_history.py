"""Customer versions over several deliveries, made up for these tests."""

import datetime as dt

from plans import plan_text
from strata.plans.customer_history import TABLE, merge_customers
from strata.schemas import BRONZE
from strata.sources.store import TableStore

DAY, NEXT_DAY = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
BATCHES = {
    "b1": [(7, "AW7", "Ann ", "Lee", "S", "F", DAY), (3, "AW3", "Bo", None, "M", "M", None)],
    "b2": [(7, "AW7", "Ann", "Lee", "M", "F", DAY), (9, "AW9", "Di", "Ox", "S", "F", DAY), (5, "AW5", "Cy", "Ng", "S", "M", DAY)],
    "b3": [(3, "AW3", "Bo", None, "M", "M", None), (7, "AW7", "Ann", "Lee", "S", "F", DAY), (7, "AW7", "old", "Lee", "S", "F", None), (None, "AW0", "no", "id", "S", "F", DAY)],
    "b4": [(3, "AW3", "Bo", None, "M", "M", NEXT_DAY)],
}


def merge(spark, store, *batches):
    for batch in batches:
        merge_customers(store, spark.createDataFrame(BATCHES[batch], BRONZE["crm_cust_info"]), batch)


def versions(store):
    rows = store.table(*TABLE).collect()
    return sorted((r.customer_key, r.version, r.customer_id, r.marital_status, r.create_date, r.from_batch, r.to_batch) for r in rows)


def test_versions_and_keys_last(spark, scratch):
    store = TableStore.open(spark, scratch)
    merge(spark, store, "b1", "b2")
    early = versions(store)
    assert [row[:3] for row in early] == [(1, 1, 3), (2, 1, 7), (2, 2, 7), (3, 1, 5), (4, 1, 9)]
    # A later run goes on from the stored history; merging a batch again changes nothing.
    store = TableStore.open(spark, scratch)
    merge(spark, store, "b2", "b3", "b3", "b4", "b4")
    assert versions(store) == [
        (1, 1, 3, "Married", None, "b1", "b4"),
        (1, 2, 3, "Married", NEXT_DAY, "b4", None),
        (2, 1, 7, "Single", DAY, "b1", "b2"),
        (2, 2, 7, "Married", DAY, "b2", "b3"),
        (2, 3, 7, "Single", DAY, "b3", None),
        (3, 1, 5, "Single", DAY, "b2", None),
        (4, 1, 9, "Single", DAY, "b2", None),
    ]


def test_merging_gathers_no_side_for_a_broadcast(spark, scratch, monkeypatch):
    store = TableStore.open(spark, scratch)
    merge(spark, store, "b1")
    written, replace_parts = [], store.replace_parts

    def noted(layer, table, dropped, parts):
        written.extend(parts.values())
        return replace_parts(layer, table, dropped, parts)

    monkeypatch.setattr(store, "replace_parts", noted)
    merge(spark, store, "b2")
    assert written
    for part in written:
        assert "BroadcastHashJoin" not in plan_text(part)
