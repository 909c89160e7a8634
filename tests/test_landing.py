"""Parsing delivered lines by position. The lines below are made up for the test."""

import datetime as dt

from strata.sources import landing

CUST = "b1/source_crm/cust_info.csv"
PRD = "b1/source_crm/prd_info.csv"
SALES = "b1/source_crm/sales_details.csv"
CAT = "b1/source_erp/PX_CAT_G1V2.csv"


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_fields_split_without_quote_handling(spark):
    lines = _lines(spark, [
        (CAT, 1, "id,cat,subcat,maintenance"),
        (CAT, 2, 'AB_CD,Z ,"q",'),
        (CAT, 3, 'AB_CD,"a,b",c,Yes'),
        (CAT, 4, ""),
    ])
    good = landing.good_rows(lines, landing.SOURCES["erp_px_cat_g1v2"]).collect()
    assert [(r.id, r.cat, r.subcat, r.maintenance) for r in good] == [("AB_CD", "Z ", '"q"', None)]
    bad = landing.bad_lines(lines).collect()
    assert [(r.line_no, r.field_count, r.reason) for r in bad] == [(3, 5, "field_count")]


def test_reasons_come_from_the_leftmost_failing_field(spark):
    long_name = "x" * 51
    lines = _lines(spark, [
        (CUST, 1, "header"),
        (CUST, 2, "12,AW1,Ann,Lee,S,F,2024-02-29"),
        (CUST, 3, "1x,AW1,Ann,Lee,S,F,2023-02-30"),
        (CUST, 4, f"13,AW1,{long_name},Lee,S,F,2023-02-30"),
        (CUST, 5, "14,AW1,Ann,Lee,S,F,2023-02-30"),
        (CUST, 6, "99999999999999999999,AW1,Ann,Lee,S,F,2023-01-01"),
        (CUST, 7, ",,,,,,"),
        (CUST, 8, "+5,AW1,Ann,Lee,S,F,2023-01-01"),
    ])
    reasons = {r.line_no: r.reason for r in landing.bad_lines(lines).collect()}
    assert reasons == {3: "bad_integer", 4: "too_long", 5: "bad_date", 6: "bad_integer", 8: "bad_integer"}
    good = {r.line_no: r for r in landing.good_rows(lines, landing.SOURCES["crm_cust_info"]).collect()}
    assert good[2].cst_create_date == dt.date(2024, 2, 29) and good[2].cst_id == 12
    assert good[7].cst_id is None and good[7].cst_key is None


def test_product_timestamps(spark):
    lines = _lines(spark, [
        (PRD, 2, "1,AB-CD-X,n,5,M ,2020-01-01,"),
        (PRD, 3, "2,AB-CD-X,n,5,M ,2020-01-01 13:45:10,2019-01-01"),
        (PRD, 4, "3,AB-CD-X,n,5,M ,2020-01-01 24:00:00,"),
        (PRD, 5, "4,AB-CD-X,n,5,M ,2020-01-01 10:00:60,"),
        (PRD, 6, "5,AB-CD-X,n,99999999999,M ,2020-01-01,"),
        (PRD, 7, "6,AB-CD-X,n,5,M ,2020-1-01,"),
    ])
    good = {r.prd_id: r.prd_start_dt for r in landing.good_rows(lines, landing.SOURCES["crm_prd_info"]).collect()}
    assert good == {1: dt.datetime(2020, 1, 1), 2: dt.datetime(2020, 1, 1, 13, 45, 10)}
    reasons = {r.line_no: r.reason for r in landing.bad_lines(lines).collect()}
    assert reasons == {4: "bad_date", 5: "bad_date", 6: "bad_integer", 7: "bad_date"}


def test_every_line_is_counted_once_in_the_manifest(spark):
    lines = _lines(spark, [
        (SALES, 1, "SLS_ORD_NUM,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"),
        (SALES, 2, "SO1,P-1,11000,20240101,20240105,20240110,10,1,10"),
        (SALES, 3, "SO1,P-1,11000,20240101,20240105,20240110,10,1"),
        (SALES, 4, ""),
    ])
    m = landing.manifest(lines).first()
    assert (m.batch, m.source_table, m.header_ok) == ("b1", "crm_sales_details", True)
    assert (m.total_lines, m.data_lines, m.good_lines, m.bad_lines) == (4, 2, 1, 1)
