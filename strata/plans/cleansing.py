"""What cleansing did to the data, column by column."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import NOT_AVAILABLE
from strata.plans import silver
from strata.schemas import BRONZE, SOURCE_ORDER, struct

#: Columns that silver derives anew, so that their delivered value was never cleansed.
DERIVED = {"crm_prd_info": ("prd_end_dt",)}
COUNTS = ("filled", "emptied", "changed")


def _comparable(raw: Column, kind: T.DataType, cleaned_kind: T.DataType) -> tuple[Column, Callable[[Column], Column]]:
    """A bronze value, and what to do with its silver value, so that both can be compared."""
    if isinstance(cleaned_kind, T.DateType) and isinstance(kind, T.IntegerType):
        return raw, lambda cleaned: F.date_format(cleaned, "yyyyMMdd").cast("int")
    if isinstance(cleaned_kind, T.DateType):
        return raw.cast("date"), lambda cleaned: cleaned
    return raw, lambda cleaned: cleaned


def _missing(value: Column, kind: T.DataType) -> Column:
    missing = value.isNull()
    return missing | (value == NOT_AVAILABLE) if isinstance(kind, T.StringType) else missing


def cleansing_changes(bronze: Callable[[str], DataFrame], as_of: str = silver.STANDARD_AS_OF) -> DataFrame:
    """How many values of each bronze column silver filled, emptied or changed.

    ``bronze`` gives each bronze table. Every row is cleaned with its delivered values at its
    side, so one pass over a table counts all its columns. A value is missing when it is NULL
    or ``n/a``. Returns table_name, column_name, rows_compared and the three counts.
    """
    tables = []
    for table in SOURCE_ORDER:
        given = bronze(table).withColumn("delivered", F.struct(*[f.name for f in struct(BRONZE[table]).fields]))
        cleaned = silver.TRANSFORMS[table](given, as_of, keep=("delivered",))
        kinds = {f.name: f.dataType for f in cleaned.schema.fields}
        rows = []
        for field in struct(BRONZE[table]).fields:
            name = field.name
            if name in DERIVED.get(table, ()):
                continue
            before, after = F.col(f"delivered.{name}"), F.col(name)
            was_missing, is_missing = _missing(before, field.dataType), _missing(after, kinds[name])
            value, convert = _comparable(before, field.dataType, kinds[name])
            tests = (
                was_missing & ~is_missing,
                ~was_missing & is_missing,
                ~was_missing & ~is_missing & (value != convert(after)),
            )
            rows.append(F.struct(
                F.lit(name).alias("column_name"),
                F.count(F.lit(1)).alias("rows_compared"),
                *[F.count_if(test).alias(count) for count, test in zip(COUNTS, tests)],
            ))
        counted = cleaned.agg(F.array(*rows).alias("columns")).select(F.explode("columns").alias("c"))
        tables.append(counted.select(F.lit(table).alias("table_name"), "c.*"))
    return reduce(DataFrame.unionByName, tables)
