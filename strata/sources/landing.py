"""Delivered CSV files, one row per line, parsed by position.

Each delivered file is held as ``(file_name, line_no, line)`` rows. Line 1 is a
header and empty lines are skipped. A line splits at every comma with no quote
handling (quotes and spaces are data), and an empty field means NULL. A line is
*good* when it has the file's number of fields and each field fits its type:
integers are an optional ``-`` and digits within range, dates are real calendar
dates written ``yyyy-MM-dd`` (product timestamps may add `` HH:mm:ss``), and text
is at most 50 characters. Every other line is *bad* and is kept, with the reason,
for quarantine instead of being dropped.

All checks are Spark expressions, so files of any size are parsed in parallel, and
one pass over the lines classifies every file of every source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.schemas import BRONZE, MAX_TEXT_LENGTH, SOURCE_ORDER, column_names, fields

#: Reasons a line is rejected, in the order they are tested.
FIELD_COUNT, BAD_INTEGER, BAD_DATE, TOO_LONG = "field_count", "bad_integer", "bad_date", "too_long"

_DIGITS = r"^-?[0-9]+\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


@dataclass(frozen=True)
class Source:
    """One delivered file kind: where it lies in a batch and which table it feeds."""

    table: str
    folder: str
    file: str

    @property
    def suffix(self) -> str:
        return f"/{self.folder}/{self.file}"

    @property
    def header(self) -> str:
        return ",".join(column_names(BRONZE[self.table]))

    @property
    def fields(self) -> list[tuple[str, str]]:
        return fields(BRONZE[self.table])


#: The six delivered files of a batch, in load order (CRM first).
SOURCES = {
    "crm_cust_info": Source("crm_cust_info", "source_crm", "cust_info.csv"),
    "crm_prd_info": Source("crm_prd_info", "source_crm", "prd_info.csv"),
    "crm_sales_details": Source("crm_sales_details", "source_crm", "sales_details.csv"),
    "erp_cust_az12": Source("erp_cust_az12", "source_erp", "CUST_AZ12.csv"),
    "erp_loc_a101": Source("erp_loc_a101", "source_erp", "LOC_A101.csv"),
    "erp_px_cat_g1v2": Source("erp_px_cat_g1v2", "source_erp", "PX_CAT_G1V2.csv"),
}
assert tuple(SOURCES) == SOURCE_ORDER


_PARTS, _COUNT = "__fields", "__field_count"


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(parts: Column, i: int) -> Column:
    return F.nullif(F.try_element_at(parts, F.lit(i + 1)), F.lit(""))


_STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _full_stamp(v: Column) -> Column:
    """A date alone means midnight."""
    return F.concat(v, F.when(F.length(v) == 10, F.lit(" 00:00:00")).otherwise(F.lit("")))


def _value(v: Column, kind: str) -> Column:
    """The typed value of a field text that passed its checks."""
    if kind in ("bigint", "int"):
        return v.try_cast(kind)
    if kind == "date":
        return F.try_to_date(v, "yyyy-MM-dd")
    if kind == "timestamp_ntz":
        return F.when(_reason(v, F.lit(kind)).isNull(), F.to_timestamp_ntz(_full_stamp(v), F.lit(_STAMP_FORMAT)))
    return v


def _reason(v: Column, kind: Column) -> Column:
    """Why a field text fails its kind, or NULL when it passes.

    An empty field (NULL) always passes. Integers are an optional ``-`` and digits
    within the type's range, dates real days written ``yyyy-MM-dd``, timestamps the
    same optionally followed by a real ``HH:mm:ss`` (the strict parse rejects hours
    over 23 and minutes or seconds over 59), and text at most 50 characters. With a
    literal ``kind`` the optimizer keeps only that kind's test.
    """
    in_range = F.when(kind == "bigint", v.try_cast("bigint").isNotNull()).otherwise(
        v.try_cast("int").isNotNull()
    )
    integer_ok = v.rlike(_DIGITS) & in_range
    date_ok = v.rlike(_DATE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    stamp_ok = v.rlike(_STAMP) & F.try_to_timestamp(_full_stamp(v), F.lit(_STAMP_FORMAT)).isNotNull()
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind.isin("bigint", "int"), F.when(~integer_ok, F.lit(BAD_INTEGER)))
        .when(kind == "date", F.when(~date_ok, F.lit(BAD_DATE)))
        .when(kind == "timestamp_ntz", F.when(~stamp_ok, F.lit(BAD_DATE)))
        .otherwise(F.when(F.length(v) > MAX_TEXT_LENGTH, F.lit(TOO_LONG)))
    )


def _split(lines: DataFrame) -> DataFrame:
    """Add the line's fields and their number, computed once per line."""
    return lines.withColumn(_PARTS, _fields(F.col("line"))).withColumn(_COUNT, F.size(_PARTS))


def typed_fields(texts: list[Column], source: Source) -> tuple[list[Column], Column]:
    """Typed values of a line's field texts (NULL for empty) and the reason they fail.

    The leftmost failing field gives the reason; NULL means every field passes.
    """
    values, failures = [], []
    for raw, (name, kind) in zip(texts, source.fields):
        values.append(_value(raw, kind).alias(name))
        failures.append(_reason(raw, F.lit(kind)))
    return values, F.coalesce(*failures)


def parse_columns(source: Source) -> tuple[list[Column], Column]:
    """Typed field values of a split line and the reason it is bad (NULL when good).

    The expressions read the columns added by ``_split``.
    """
    parts = F.col(_PARTS)
    values, field_reason = typed_fields([_field(parts, i) for i in range(len(source.fields))], source)
    reason = F.when(F.col(_COUNT) != len(source.fields), F.lit(FIELD_COUNT)).otherwise(field_reason)
    return values, reason


def _any_source_reason(table: Column) -> Column:
    """The rejection reason of a split line of whichever source ``table`` names.

    The field kinds of each source are an array literal and every field is tested
    with the same rule, so one small expression covers all six layouts.
    """
    kinds = None
    for s in SOURCES.values():
        arr = F.array(*[F.lit(k) for _, k in s.fields])
        kinds = F.when(table == s.table, arr) if kinds is None else kinds.when(table == s.table, arr)
    per_field = F.transform(
        F.col(_PARTS), lambda x, i: _reason(F.nullif(x, F.lit("")), F.try_element_at(kinds, i + 1))
    )
    first_failure = F.try_element_at(F.filter(per_field, lambda r: r.isNotNull()), F.lit(1))
    return F.when(F.col(_COUNT) != F.size(kinds), F.lit(FIELD_COUNT)).otherwise(first_failure)


def is_data_line() -> Column:
    """Lines that carry data: not the header and not empty."""
    return (F.col("line_no") != 1) & (F.col("line") != "")


def source_lines(lines: DataFrame, source: Source) -> DataFrame:
    """The data lines of every delivered file of one source."""
    return lines.where(F.col("file_name").endswith(source.suffix) & is_data_line())


def parse(lines: DataFrame, source: Source) -> DataFrame:
    """Data lines of ``source`` with ``field_count``, ``reason`` and the typed fields."""
    values, reason = parse_columns(source)
    return _split(source_lines(lines, source)).select(
        "file_name",
        "line_no",
        "line",
        F.col(_COUNT).alias("field_count"),
        reason.alias("reason"),
        *values,
    )


def good_rows(lines: DataFrame, source: Source) -> DataFrame:
    """Good lines of ``source`` as typed rows, keyed by ``file_name`` and ``line_no``."""
    names = [n for n, _ in source.fields]
    return parse(lines, source).where(F.col("reason").isNull()).select("file_name", "line_no", *names)


def bad_lines(lines: DataFrame, source: Source | None = None) -> DataFrame:
    """Rejected lines with ``field_count`` and ``reason``; all sources when none is given."""
    cols = ["file_name", "line_no", "line", "field_count", "reason"]
    if source is not None:
        return parse(lines, source).where(F.col("reason").isNotNull()).select(*cols)
    return classify(lines).where(F.col("status") == "bad").select(*cols)


def source_of(file_name: Column) -> Column:
    """The bronze table a delivered file feeds, from the end of its name."""
    expr = None
    for s in SOURCES.values():
        cond = file_name.endswith(s.suffix)
        expr = F.when(cond, F.lit(s.table)) if expr is None else expr.when(cond, F.lit(s.table))
    return expr


def classify(lines: DataFrame) -> DataFrame:
    """Every delivered line with its source table, ``status`` and rejection ``reason``.

    ``status`` is ``header`` (line 1), ``empty``, ``good`` or ``bad``; files of no
    known source get NULL. One scan covers all sources: each line is split once and
    only its own source's rules decide.
    """
    table = source_of(F.col("file_name"))
    reason = F.when(F.col("source_table").isNotNull(), _any_source_reason(F.col("source_table")))
    status = (
        F.when(F.col("line_no") == 1, F.lit("header"))
        .when(F.col("line") == "", F.lit("empty"))
        .when(F.col("source_table").isNull(), F.lit(None))
        .when(F.col("reason").isNull(), F.lit("good"))
        .otherwise(F.lit("bad"))
    )
    return (
        _split(lines.withColumn("source_table", table))
        .withColumn("field_count", F.col(_COUNT))
        .withColumn("reason", F.when(is_data_line(), reason))
        .withColumn("status", status)
        .drop(_PARTS, _COUNT)
    )


def manifest(lines: DataFrame) -> DataFrame:
    """One row per delivered file: batch, source table, header check and line counts."""
    header = None
    for s in SOURCES.values():
        cond = F.col("source_table") == s.table
        h = F.lit(s.header.lower())
        header = F.when(cond, h) if header is None else header.when(cond, h)
    c = classify(lines).withColumn("expected_header", header)
    header_ok = F.max(F.when(F.col("line_no") == 1, F.lower(F.col("line")) == F.col("expected_header")))
    return c.groupBy("file_name").agg(
        F.first(F.substring_index(F.col("file_name"), "/", 1)).alias("batch"),
        F.first("source_table").alias("source_table"),
        F.coalesce(header_ok, F.lit(False)).alias("header_ok"),
        F.count(F.lit(1)).alias("total_lines"),
        F.count(F.when(is_data_line(), 1)).alias("data_lines"),
        F.count(F.when(F.col("status") == "good", 1)).alias("good_lines"),
        F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
    )
