"""Compare a Spark DataFrame with a DuckDB statement over the same bronze tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

BRONZE_VIEWS = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
    "landing_lines",
)


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BRONZE_VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm_value(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 9):
    return [tuple(_norm_value(v, digits) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str, digits: int = 9):
    return [tuple(_norm_value(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def columns_of_duck(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]


def diff(spark_rows, duck_rows, limit: int = 10) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return f"spark rows {len(spark_rows)}, duckdb rows {len(duck_rows)}\nonly in spark: {only_spark}\nonly in duckdb: {only_duck}"


def assert_same(df, con, sql: str, digits: int = 9) -> None:
    """Same column names and the same multiset of rows (floats rounded)."""
    assert df.columns == columns_of_duck(con, sql), (df.columns, columns_of_duck(con, sql))
    s, d = rows_of_spark(df, digits), rows_of_duck(con, sql, digits)
    assert Counter(s) == Counter(d), diff(s, d)
