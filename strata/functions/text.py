"""Text rules: normalised comparison, trimming and code decoding."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

#: Label given to a missing or unknown code.
NOT_AVAILABLE = "n/a"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: ColumnOrName) -> Column:
    """Comparison form of a text value: trailing spaces dropped, upper-cased.

    Source systems compare text ignoring case and trailing spaces, so two spellings
    such as ``'aw1 '`` and ``'AW1'`` name the same key. Leading spaces still count.
    """
    return F.upper(F.rtrim(_col(c)))


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs are kept)."""
    return F.trim(_col(c))


def is_padded(c: ColumnOrName) -> Column:
    """True when the value starts or ends with a space."""
    c = _col(c)
    return c.startswith(" ") | c.endswith(" ")


def decode(
    c: ColumnOrName,
    mapping: Mapping[str, str],
    *,
    trim: bool = True,
    default: str | None = NOT_AVAILABLE,
    passthrough: Column | None = None,
) -> Column:
    """Map a coded text value to its label.

    The code is compared upper-cased, with outer spaces removed when ``trim`` is set
    or only trailing spaces otherwise (so ``' M'`` is then no match). Keys of
    ``mapping`` are matched upper-cased; several codes may share a label. A value that
    matches no code gives ``passthrough`` when given, else ``default``.
    """
    c = _col(c)
    key = F.upper(F.trim(c)) if trim else norm(c)
    by_label: dict[str, list[str]] = {}
    for code, label in mapping.items():
        by_label.setdefault(label, []).append(code.upper())
    expr = None
    for label, codes in by_label.items():
        cond = key == codes[0] if len(codes) == 1 else key.isin(codes)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    fallback = passthrough if passthrough is not None else F.lit(default)
    return fallback if expr is None else expr.otherwise(fallback)


def prefer(master: ColumnOrName, fallback: ColumnOrName, missing: str = NOT_AVAILABLE) -> Column:
    """Master value unless it is the missing label, then the fallback, then missing."""
    master = _col(master)
    return F.when(norm(master) != missing.upper(), master).otherwise(
        F.coalesce(_col(fallback), F.lit(missing))
    )
