"""Delivered batches, all made up for these tests: refresh counts, changes, origins, cleansing."""

import datetime as dt

import pytest

from strata.plans import loads
from strata.plans.cleansing import cleansing_changes
from strata.plans.deliveries import delivery_changes, trace_customers
from strata.schemas import BRONZE, struct
from strata.sources.store import TableStore

CUSTOMERS, PRODUCTS, SALES = "source_crm/cust_info.csv", "source_crm/prd_info.csv", "source_crm/sales_details.csv"
PEOPLE, PLACES, CATEGORIES = "source_erp/CUST_AZ12.csv", "source_erp/LOC_A101.csv", "source_erp/PX_CAT_G1V2.csv"


def delivered(spark, files):
    rows = [(name, i, line) for name, lines in files.items() for i, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_full_refresh_of_a_small_batch(spark, scratch):
    files = {
        CUSTOMERS: ["1,AW1,Ann,Lee,S,F,2024-01-01", "1,AW1,Ann,Ray,M,F,2024-02-01", "2,AW2,Bo,Ng,S,M,", ",AW3,No,Id,S,M,", "x,AW4,a,b,S,M,"],
        PRODUCTS: ["1,GA-HO-P1,old,5,M,2020-01-01,", "2,GA-HO-P1,new,6,M,2021-01-01,", "3,GA-XX-P2,lone,7,R,2020-01-01,"],
        SALES: ["SO1,P1,1,20240101,20240102,20240103,6,1,6", "SO1,P9,9,0,0,0,6,1,6", "SO2,P2,2,20240101,20240102,20240103,,2,7"],
        PEOPLE: ["NASAW1,1990-01-01,F", "AW2,1990-01-01,M", "AW2,1991-01-01,M"],
        PLACES: ["AW-1,DE", "AW-2,USA"],
        CATEGORIES: ["GA_HO,Gadgets,Holders,Yes"],
    }
    lines = delivered(spark, {f"b1/{name}": rows for name, rows in files.items()})
    counts = loads.full_refresh(TableStore(spark, scratch), lines, "b1").collect()
    assert {layer: [r.row_count for r in counts if r.layer == layer] for layer in ("bronze", "silver", "gold")} == {
        "bronze": [4, 3, 3, 3, 2, 1],
        "silver": [2, 3, 3, 3, 2, 1],
        "gold": [3, 2, 4],  # customer 2 has two birth dates, so two rows, and so has the sale
    }


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0, "hot_rows": 2}], ids=["broadcast", "shuffled"])
def test_changes_are_found_whatever_the_order_of_lines(spark, options):
    lines = delivered(spark, {
        f"b1/{PLACES}": ["AW-1,DE", "AW-2,US", "AW-3,US", ",FR", ",IT", "AW-9,DE"],
        f"b1/{SALES}": ["SO1,P1,1,1,1,1,1,1,1"],
        f"b2/{SALES}": ["SO1,P1,01,1,1,1,1,1,1"],
        f"b3/{PLACES}": [",IT", "AW-2,us", "AW-1,DE", "AW-4,DE", ",FR", "AW-9,DE", "AW-9,DE", "bad"],
        f"b4/{PLACES}": [],
    })
    got = {tuple(r)[1:] for r in delivery_changes(lines, **options).collect() if r.source_table == "erp_loc_a101"}
    b3 = {("AW-2", "changed", 1, 1), ("AW-3", "removed", 1, 0), ("AW-4", "added", 0, 1), ("AW-9", "changed", 1, 2)}
    b4 = {("AW-1", "removed", 1, 0), ("AW-2", "removed", 1, 0), ("AW-4", "removed", 1, 0), ("AW-9", "removed", 2, 0), (None, "removed", 2, 0)}
    assert got == {("b3", "b1", *r) for r in b3} | {("b4", "b3", *r) for r in b4}
    # 01 and 1 are the same number.
    assert {r.source_table for r in delivery_changes(lines, **options).collect()} == {"erp_loc_a101"}
    assert delivery_changes(lines.limit(0)).count() == 0


@pytest.mark.parametrize("options", [{}, {"broadcast_rows": 0, "hot_rows": 2}], ids=["broadcast", "shuffled"])
def test_every_customer_is_traced_to_its_lines(spark, options):
    old, new, same = "1,AW1 ,Ann,Lee,S,F,2024-01-01", "1,aw1,Ann,Ray,M,F,2024-02-01", "2,,Bo,Ng,S,M,"
    lines = delivered(spark, {
        f"b1/{CUSTOMERS}": [old, new, same, same, ",AW7,No,Id,S,M,", "x,AW1,a,b,S,M,"],
        f"b1/{PEOPLE}": ["NASAW1,,F", "AW1 ,,M", "AW8,,M", ",,M"],
        f"b1/{PLACES}": ["AW-1,DE", "XX-1,DE"],
        f"b2/{CUSTOMERS}": [old],
    })
    got = {(r.customer_id, r.file_name[:2], r.line_no, r.role) for r in trace_customers(lines, **options).collect()}
    assert got == {
        (1, "b1", 2, "superseded"), (1, "b1", 3, "master"), (2, "b1", 4, "master"), (2, "b1", 5, "superseded"),
        (1, "b2", 2, "master"),
        (1, "b1", 2, "demographics"), (1, "b1", 3, "demographics"), (1, "b1", 2, "location"),
    }


def test_cleansing_is_counted_per_column(spark):
    day, stamp = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 8, 30)
    rows = {
        "crm_cust_info": [(1, "AW1", " Ann", "n/a", "S", None, day), (1, "AW1", "Ann", "Lee", "S", "F", None), (None,) * 7],
        "crm_prd_info": [(1, "GA-HO-P1", "n", None, "M ", stamp, stamp), (2, "GA-HO-P2", "n", 3, "?", None, None)],
        "crm_sales_details": [("S", "P", 1, 20240101, 0, 20240230, None, 2, 5), ("S", "P", 1, None, 20240101, 20240101, 10, 2, 5)],
        "erp_cust_az12": [("NASAW1", dt.date(2999, 1, 1), "Male"), ("AW2", day, "")],
        "erp_loc_a101": [("AW-1", "DE"), ("AW2", None), ("AW3", "France")],
        "erp_px_cat_g1v2": [("GA_HO", " Gadgets", None, "yes")],
    }
    tables = {t: spark.createDataFrame(data, struct(BRONZE[t])) for t, data in rows.items()}
    got = cleansing_changes(tables.__getitem__).collect()
    assert len(got) == 31
    assert {r.table_name: r.rows_compared for r in got} == {
        "crm_cust_info": 1, "crm_prd_info": 2, "crm_sales_details": 2, "erp_cust_az12": 2, "erp_loc_a101": 3, "erp_px_cat_g1v2": 1
    }
    assert {r.column_name if r.table_name != "erp_loc_a101" else f"place {r.column_name}": tuple(r)[3:] for r in got if any(tuple(r)[3:])} == {
        "cst_firstname": (0, 0, 1), "cst_marital_status": (0, 0, 1),
        "prd_key": (0, 0, 2), "prd_cost": (1, 0, 0), "prd_line": (0, 1, 1),
        "sls_ship_dt": (0, 1, 0), "sls_due_dt": (0, 1, 0), "sls_sales": (1, 0, 0),
        "cid": (0, 0, 1), "bdate": (0, 1, 0), "gen": (0, 1, 0),
        "place cid": (0, 0, 1), "place cntry": (0, 0, 1),
    }
