"""Column expressions for cleaning and conforming warehouse data.

Every function returns a ``Column`` built from Spark's own functions, so the rules run
inside whole-stage code generation with no Python on the executors.
"""

from strata.functions.dates import int_to_date
from strata.functions.keys import (
    category_id,
    product_number,
    strip_prefix,
    strip_separator,
)
from strata.functions.measures import repair_price, repair_sales
from strata.functions.text import (
    decode,
    is_padded,
    norm,
    prefer,
    trim_spaces,
)

__all__ = [
    "category_id",
    "decode",
    "int_to_date",
    "is_padded",
    "norm",
    "prefer",
    "product_number",
    "repair_price",
    "repair_sales",
    "strip_prefix",
    "strip_separator",
    "trim_spaces",
]
