"""Streams give the batch result whatever the arrival order, and survive restarts."""

import datetime
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_folder
from strata.plans.jobs import landing_lines, stream_landing_sales, stream_latest_customers, warehouse
from strata.schemas import BRONZE, LANDING_LINES
from strata.sources import landing
from strata.streaming import landing_sales, latest_customers


def _split_into_files(df, folder, column, pieces):
    """Write ``df`` as ``pieces`` separate Parquet folders of files, in shuffled order."""
    os.makedirs(folder, exist_ok=True)
    parts = df.withColumn("__piece", F.abs(F.xxhash64(column)) % pieces)
    for i in reversed(range(pieces)):
        parts.where(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return [f"{folder}/part-{i:03d}" for i in range(pieces)]


def _counter(df):
    return Counter(map(tuple, df.collect()))


def test_sales_stream_survives_a_failed_batch(spark, scratch):
    folder = data_folder("sf0.001")
    lines = landing_lines(spark, folder)
    source = f"{scratch}/incoming"
    _split_into_files(lines, source, "file_name", 4)
    root = f"{scratch}/out"
    expected = landing_sales.clean_sales_lines(lines)[0]

    original = landing_sales.write_batch
    calls = {"n": 0}

    def failing(df, target, batch_id):
        calls["n"] += 1
        if batch_id == 2 and "silver_sales" in target:
            raise RuntimeError("executor lost")
        original(df, target, batch_id)

    landing_sales.write_batch = failing
    try:
        query = landing_sales.start(spark, source + "/*", root, max_files_per_trigger=1)
        with pytest.raises(Exception):
            query.awaitTermination()
    finally:
        landing_sales.write_batch = original
    query = landing_sales.start(spark, source + "/*", root, max_files_per_trigger=1)
    query.awaitTermination()
    got = landing_sales.result(spark, root)
    assert _counter(got) == _counter(expected)
    assert got.count() == got.select("file_name", "line_no").distinct().count()
    bad = landing_sales.quarantined(spark, root)
    sales = landing.SOURCES["crm_sales_details"]
    assert _counter(bad) == _counter(landing.bad_lines(lines, sales))


def test_latest_customers_stream_matches_silver(spark, scratch):
    folder = data_folder("sf0.001")
    raw = spark.read.parquet(f"{folder}/crm_cust_info.parquet")
    source = f"{scratch}/customers"
    _split_into_files(raw, source, "cst_create_date", 5)
    root = f"{scratch}/latest"
    latest_customers.start(spark, source + "/*", root, max_files_per_trigger=2).awaitTermination()
    got = latest_customers.result(spark, root)
    want = warehouse(spark, folder).silver("crm_cust_info").drop("dwh_load_date")
    assert _counter(got) == _counter(want)


def test_latest_customers_stream_restarts_from_saved_state(spark, scratch):
    import shutil

    folder = data_folder("sf0.001")
    raw = spark.read.parquet(f"{folder}/crm_cust_info.parquet")
    staged = f"{scratch}/staged"
    parts = _split_into_files(raw, staged, "cst_key", 6)
    source = f"{scratch}/arriving"
    os.makedirs(source)
    root = f"{scratch}/latest"
    for part in parts[:3]:
        shutil.copytree(part, f"{source}/{os.path.basename(part)}")
    latest_customers.start(spark, source + "/*", root, max_files_per_trigger=1).awaitTermination()
    first = latest_customers.result(spark, root).count()
    for part in parts[3:]:
        shutil.copytree(part, f"{source}/{os.path.basename(part)}")
    latest_customers.start(spark, source + "/*", root, max_files_per_trigger=1).awaitTermination()
    got = latest_customers.result(spark, root)
    want = warehouse(spark, folder).silver("crm_cust_info").drop("dwh_load_date")
    assert first < got.count()
    assert _counter(got) == _counter(want)


def test_sales_stream_reads_a_table_stored_as_a_folder_of_files(spark, scratch):
    # Order lines made up for the test.
    name = "batch_0001/source_crm/sales_details.csv"
    lines = [(name, 1, "header")] + [
        (name, n, f"SO{n},BK-1,{11000 + n},20240105,20240106,20240107,20,2,10") for n in range(2, 8)
    ]
    table = spark.createDataFrame(lines, LANDING_LINES)
    table.repartition(3).write.parquet(f"{scratch}/landing_lines.parquet")
    got = stream_landing_sales(spark, scratch)
    assert sorted(r.sls_ord_num for r in got.collect()) == [f"SO{n}" for n in range(2, 8)]


def test_customer_stream_reads_a_table_stored_as_a_folder_of_files(spark, scratch):
    # Customers made up for the test.
    day = datetime.date(2024, 1, 1)
    rows = [
        (11000 + i % 4, f"AW0001100{i % 4}", f"Name{i}", "Lee", "S", "F", day + datetime.timedelta(i)) for i in range(8)
    ]
    spark.createDataFrame(rows, BRONZE["crm_cust_info"]).repartition(3).write.parquet(f"{scratch}/crm_cust_info.parquet")
    got = stream_latest_customers(spark, scratch)
    assert sorted((r.cst_id, r.cst_firstname) for r in got.collect()) == [(11000 + i, f"Name{i + 4}") for i in range(4)]
