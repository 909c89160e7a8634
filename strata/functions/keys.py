"""Key alignment rules between the CRM and ERP sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col

#: Length of the category prefix at the start of a CRM product key (``GA-HO``).
CATEGORY_PREFIX_LENGTH = 5


def category_id(prd_key: ColumnOrName) -> Column:
    """Category id of a CRM product key: its first five characters, ``-`` made ``_``."""
    return F.replace(
        F.substring(_col(prd_key), 1, CATEGORY_PREFIX_LENGTH), F.lit("-"), F.lit("_")
    )


def product_number(prd_key: ColumnOrName) -> Column:
    """Product number of a CRM product key: everything after the category and its dash.

    Keys of six characters or fewer give the empty string; NULL stays NULL.
    """
    return F.substring(_col(prd_key), CATEGORY_PREFIX_LENGTH + 2, 1 << 30)


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, matched in any case."""
    c = _col(c)
    return F.when(
        F.upper(c).startswith(prefix.upper()), F.substring(c, len(prefix) + 1, 1 << 30)
    ).otherwise(c)


def strip_separator(c: ColumnOrName, prefix: str, separator: str = "-") -> Column:
    """Remove every ``separator`` from values that start with ``prefix`` in any case."""
    c = _col(c)
    return F.when(
        F.upper(c).startswith(prefix.upper()), F.replace(c, F.lit(separator), F.lit(""))
    ).otherwise(c)
