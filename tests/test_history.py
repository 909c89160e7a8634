"""Latest rows, version end dates and surrogate keys."""

import datetime as dt
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from plans import plan_text
from strata.operators.history import latest_per_key
from strata.operators.keys import with_surrogate_key
from strata.plans import silver

CUSTOMER = (
    "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date"
)
PRODUCT = (
    "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
)


def test_newest_row_wins_and_null_dates_are_oldest(spark):
    rows = [
        (1, "AW1", "a", "x", "S", "M", None),
        (1, "AW1", "b", "x", "S", "M", dt.date(2020, 1, 1)),
        (1, "AW1", "c", "x", "S", "M", dt.date(2021, 1, 1)),
        (None, "AW9", "d", "x", "S", "M", dt.date(2022, 1, 1)),
    ]
    got = silver.silver_customers(spark.createDataFrame(rows, CUSTOMER)).collect()
    assert [(r.cst_id, r.cst_firstname) for r in got] == [(1, "c")]


def test_ties_have_one_winner_under_any_partitioning(spark):
    rows = [(7, "AW7", n, "x", "S", "M", dt.date(2020, 1, 1)) for n in ("b", None, "a")]
    df = spark.createDataFrame(rows, CUSTOMER)
    winners = {
        tuple(latest_per_key(d, "cst_id", "cst_create_date", ["cst_key", "cst_firstname"]).first())
        for d in (df, df.repartition(3), df.orderBy(F.rand(1)).coalesce(1))
    }
    assert len(winners) == 1
    assert winners.pop()[2] is None  # NULL sorts first among tied rows


def test_version_end_is_day_before_next_start(spark):
    ts = dt.datetime
    rows = [
        (1, "XA-YB-Q-1", "n", 1, "M", ts(2020, 1, 1), ts(2030, 1, 1)),
        (2, "xa-yb-q-1 ", "n", 1, "M", ts(2020, 3, 1), None),
        (3, "XC-YD-Q-1", "n", 1, "M", ts(2020, 1, 1), None),
    ]
    got = {r.prd_id: r.prd_end_dt for r in silver.silver_products(spark.createDataFrame(rows, PRODUCT)).collect()}
    assert got == {1: dt.date(2020, 2, 29), 2: None, 3: None}


def test_same_day_versions_end_before_they_start(spark):
    ts = dt.datetime
    rows = [(1, "K-1-A", "n", 1, "M", ts(2020, 1, 1), None), (2, "K-1-A", "n", 1, "M", ts(2020, 1, 1), None)]
    got = {r.prd_id: r.prd_end_dt for r in silver.silver_products(spark.createDataFrame(rows, PRODUCT)).collect()}
    assert got == {1: dt.date(2019, 12, 31), 2: None}


def test_surrogate_keys_follow_the_order(spark):
    df = spark.createDataFrame([(30,), (10,), (20,)], "id bigint")
    got = {r.id: r.k for r in with_surrogate_key(df, "k", [F.col("id").asc_nulls_first()]).collect()}
    assert got == {10: 1, 20: 2, 30: 3}


def test_keys_equal_a_global_numbering(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 997).alias("a"), (F.col("id") * 7 % 13).alias("b"), F.col("id").alias("c")
    ).union(spark.createDataFrame([(None, 1, 9999)], "a bigint, b bigint, c bigint"))
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    keyed = with_surrogate_key(df, "k", order)
    plain = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert Counter(map(tuple, keyed.collect())) == Counter(map(tuple, plain.collect()))
    keys = [r.k for r in keyed.select("k").collect()]
    assert sorted(keys) == list(range(1, 5002))


def test_hot_version_groups_are_cut_into_ranges_with_the_same_result(spark):
    ts = F.timestamp_seconds
    # Made-up product versions: one key holds most of them, with repeated start days.
    df = spark.range(0, 4000).select(
        F.col("id").alias("prd_id"),
        F.when(F.col("id") % 10 < 8, F.lit("HOT-K-1")).otherwise(F.concat(F.lit("K-"), (F.col("id") % 37).cast("string")))
        .alias("prd_key"),
        F.lit("n").alias("prd_nm"),
        F.lit(1).alias("prd_cost"),
        F.lit("M").alias("prd_line"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(ts((F.col("id") % 700) * 86400)).cast("timestamp_ntz")
        .alias("prd_start_dt"),
        F.lit(None).cast("timestamp_ntz").alias("prd_end_dt"),
    )
    plain = silver.product_versions(df)
    ranged = silver.product_versions(df, hot_rows=500)
    assert Counter(map(tuple, ranged.collect())) == Counter(map(tuple, plain.collect()))
    assert "percentile_approx" in plan_text(ranged)


def test_keys_of_a_hot_first_value_stay_gap_free(spark):
    # Made-up rows: one id holds most of them.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 7, F.lit(5)).otherwise(F.col("id")).alias("a"),
        (F.col("id") * 7919 % 6007).alias("b"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("a", "b")]
    keyed = with_surrogate_key(df, "k", order)
    plain = df.withColumn("k", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert Counter(map(tuple, keyed.collect())) == Counter(map(tuple, plain.collect()))


def test_keys_without_any_first_value_or_row(spark):
    order = [F.col(c).asc_nulls_first() for c in ("a", "b")]
    df = spark.range(50).select(F.lit(None).cast("long").alias("a"), F.col("id").alias("b"))
    assert all(r.k == r.b + 1 for r in with_surrogate_key(df, "k", order).collect())
    assert with_surrogate_key(df.limit(0), "k", order).collect() == []


def test_newest_row_by_timestamp_without_time_zone(spark):
    ts = dt.datetime
    df = spark.createDataFrame(
        [(1, ts(2021, 3, 14, 2, 30), "a"), (1, ts(2021, 3, 14, 3, 10), "b"), (1, None, "c"), (2, None, "d")],
        "k bigint, t timestamp_ntz, v string",
    )
    got = {r.k: r.v for r in latest_per_key(df, "k", "t").collect()}
    assert got == {1: "b", 2: "d"}
