"""Date rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def int_to_date(c: ColumnOrName, strict: bool = False) -> Column:
    """Read a ``yyyyMMdd`` integer as a date.

    Values that are not positive eight-digit numbers give NULL. An eight-digit value
    that names no calendar day (``20230230``) gives NULL, or fails the query when
    ``strict`` is set.
    """
    c = _col(c)
    eight_digits = c.between(10_000_000, 99_999_999)
    # Split the digits arithmetically; the try_ constructor gives NULL for a day
    # the calendar lacks, which is cheaper than printing and parsing text.
    year = (c / 10_000).cast("int")
    month = (c / 100).cast("int") % 100
    day = c % 100
    zero = F.lit(0)
    parsed = F.try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")
    if strict:
        parsed = F.when(
            parsed.isNull(),
            F.raise_error(F.concat(F.lit("not a calendar date: "), c.cast("string"))),
        ).otherwise(parsed)
    return F.when(eight_digits, parsed)


def not_after(c: ColumnOrName, limit_date: Column) -> Column:
    """The date itself, or NULL when it lies after ``limit_date``."""
    c = _col(c)
    return F.when(~(c > limit_date) | c.isNull(), c)
