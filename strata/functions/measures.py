"""Sales amount repairs.

Both repairs read the raw row: the repaired sales value is never fed into the price
repair, and a positive but inconsistent sales value is kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def repair_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Sales when positive, else quantity times the absolute price; NULL if that overflows."""
    sales, quantity, price = _col(sales), _col(quantity), _col(price)
    bad = sales.isNull() | (sales <= 0)
    return F.when(bad, F.try_multiply(quantity, F.abs(price))).otherwise(sales)


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Price when positive, else sales divided by quantity, truncated toward zero.

    A zero or missing quantity, or missing sales, leaves the price NULL.
    """
    sales, quantity, price = _col(sales), _col(quantity), _col(price)
    bad = price.isNull() | (price <= 0)
    derived = F.call_function("div", sales, F.nullif(quantity, F.lit(0))).cast("int")
    return F.when(bad, derived).otherwise(price)
