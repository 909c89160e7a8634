"""Cleansing rules on hand-made rows, including the awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    category_id,
    decode,
    int_to_date,
    norm,
    prefer,
    product_number,
    repair_price,
    repair_sales,
    strip_prefix,
    strip_separator,
)
from strata.plans import silver


def test_sales_repairs_read_the_raw_row(spark):
    rows = [
        (None, 2, 10, 20, 10),
        (0, 2, -10, 20, 0),
        (25, 2, 10, 25, 10),
        (7, 2, None, 7, 3),
        (30, 2, -10, 30, 15),
        (-7, 2, None, None, -3),
        (None, 2, -10, 20, None),
        (10, 0, None, 10, None),
    ]
    df = spark.createDataFrame(rows, "s int, q int, p int, want_s int, want_p int")
    got = df.select(
        repair_sales("s", "q", "p").alias("s2"), repair_price("s", "q", "p").alias("p2"), "want_s", "want_p"
    ).collect()
    for r in got:
        assert (r.s2, r.p2) == (r.want_s, r.want_p)


def test_int_dates(spark):
    df = spark.createDataFrame(
        [(20240229,), (0,), (5489,), (-2010122,), (201012290,), (None,), (20230229,)], "d int"
    )
    got = [r[0] for r in df.select(int_to_date("d")).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_strict_int_date_fails_on_impossible_day(spark):
    df = spark.createDataFrame([(20230229,)], "d int")
    with pytest.raises(Exception, match="not a calendar date"):
        df.select(int_to_date("d", strict=True)).collect()


def test_product_line_ignores_trailing_but_not_leading_spaces(spark):
    df = spark.createDataFrame([("r ",), (" R",), (None,), ("M",)], "c string")
    got = [r[0] for r in df.select(decode("c", silver.PRODUCT_LINE, trim=False)).collect()]
    assert got == ["Road", "n/a", "n/a", "Mountain"]


def test_gender_words_only_in_erp(spark):
    df = spark.createDataFrame([("Male",), (" f ",), ("",)], "c string")
    crm = [r[0] for r in df.select(decode("c", silver.CRM_GENDER)).collect()]
    erp = [r[0] for r in df.select(decode("c", silver.ERP_GENDER)).collect()]
    assert crm == ["n/a", "Female", "n/a"]
    assert erp == ["Male", "Female", "n/a"]


def test_country_names(spark):
    bronze = spark.createDataFrame(
        [("AW-0-1", " usa "), ("XX-01", "  "), ("aw-2", None), ("AW3", " france ")], "cid string, cntry string"
    )
    got = [tuple(r) for r in silver.silver_locations(bronze).select("cid", "cntry").collect()]
    assert got == [("AW01", "United States"), ("XX-01", "n/a"), ("aw2", "n/a"), ("AW3", "france")]


def test_product_key_split(spark):
    df = spark.createDataFrame([("XA-YB-Q-1",), ("XA-YB",), (None,)], "k string")
    got = [tuple(r) for r in df.select(category_id("k"), product_number("k")).collect()]
    assert got == [("XA_YB", "Q-1"), ("XA_YB", ""), (None, None)]


def test_key_prefixes(spark):
    df = spark.createDataFrame([("NASAW1",), ("nasAW1",), ("NASNAS1",), ("AW1",)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c", "NAS")).collect()] == ["AW1", "AW1", "NAS1", "AW1"]
    df = spark.createDataFrame([("AW-0-1",), ("XX-01",)], "c string")
    assert [r[0] for r in df.select(strip_separator("c", "AW-")).collect()] == ["AW01", "XX-01"]


def test_future_birth_dates_dropped(spark):
    bronze = spark.createDataFrame(
        [("AW1", dt.date(2026, 1, 1), "M"), ("AW2", dt.date(2026, 1, 2), "F"), ("AW3", dt.date(1900, 1, 1), None)],
        "cid string, bdate date, gen string",
    )
    got = [r.bdate for r in silver.silver_demographics(bronze, "2026-01-01 00:00:00").collect()]
    assert got == [dt.date(2026, 1, 1), None, dt.date(1900, 1, 1)]


def test_source_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(prefer("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_norm_matches_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("aw1 ", "AW1"), (" aw1", "AW1")], "a string, b string")
    assert [r[0] for r in df.select(norm("a") == norm("b")).collect()] == [True, False]


def test_customer_names_trimmed_and_codes_decoded(spark):
    bronze = spark.createDataFrame(
        [(1, "AW1 ", "  Ana ", "Lee\t", " s", "Male", dt.date(2020, 1, 1))],
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    r = silver.silver_customers(bronze).first()
    assert (r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr) == (
        "AW1 ", "Ana", "Lee\t", "Single", "n/a"
    )
    assert r.dwh_load_date == dt.datetime(2026, 1, 1)
    assert bronze.select(F.lit(1)).count() == 1
