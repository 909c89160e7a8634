"""Load jobs: delivered files to bronze, bronze to silver, silver to gold.

Every table write goes through a ``TableStore``, so a failed write never damages the
published table: the new version is written first and the table is repointed only
after success. Each load appends its per-table outcome (status, rows, duration and
error) to the run log table ``audit.load_log``. Bad delivered lines are kept in
``audit.quarantine``, one part per delivered file: a file that is delivered again replaces
its own part and leaves the others where they are.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import gold, silver
from strata.plans.silver import STANDARD_AS_OF
from strata.plans.warehouse import Warehouse
from strata.schemas import BRONZE, MAX_TEXT_LENGTH, SILVER, SOURCE_ORDER, struct
from strata.sources import csv_files, landing
from strata.sources.store import Staged, TableMismatch, TableStore

LOG_SCHEMA = (
    "run_id string, layer string, table_name string, file_name string, status string, "
    "rows_written bigint, rows_rejected bigint, started_at timestamp_ntz, seconds double, error string"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, field_count int, reason string"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")


class LoadError(RuntimeError):
    """A load stopped at a failing table; ``log`` holds what the run did."""

    def __init__(self, message: str, log: list[dict]):
        super().__init__(message)
        self.log = log


@dataclass
class RunLog:
    """Outcome of every table of one load run, appended to ``audit.load_log``."""

    store: TableStore
    layer: str
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    records: list[dict] = field(default_factory=list)

    def record(self, table_name, status, started, rows=None, rejected=None, file_name=None, error=None, ended=None):
        self.records.append({
            "run_id": self.run_id,
            "layer": self.layer,
            "table_name": table_name,
            "file_name": file_name,
            "status": status,
            "rows_written": rows,
            "rows_rejected": rejected,
            "started_at": datetime.fromtimestamp(started) if started else None,
            "seconds": ((ended or time.time()) - started) if started else None,
            "error": error,
        })

    def flush(self) -> None:
        if not self.records:
            return
        rows = [tuple(r[n] for n in _LOG_COLUMNS) for r in self.records]
        df = self.store.spark.createDataFrame(rows, struct(LOG_SCHEMA))
        self.store.append("audit", "load_log", df)


_LOG_COLUMNS = [n.split()[0] for n in LOG_SCHEMA.split(", ")]


def _summary(spark: SparkSession, rows: list[tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(rows, struct(ddl))


# -- setup ---------------------------------------------------------------------------

def warehouse_setup(store: TableStore) -> None:
    """Create what is missing of the layers, the typed bronze and silver tables and the logs."""
    store.ensure_layers()
    for table in SOURCE_ORDER:
        store.create_empty("bronze", table, struct(BRONZE[table]), max_text_length=MAX_TEXT_LENGTH)
        store.create_empty("silver", table, struct(SILVER[table]))
    _create_logs(store)


def _create_logs(store: TableStore) -> None:
    store.create_empty("audit", "load_log", struct(LOG_SCHEMA))
    store.create_empty("audit", "quarantine", struct(QUARANTINE_SCHEMA))


def reset_warehouse(store: TableStore) -> None:
    """Drop every table and view of bronze, silver and gold, and set the warehouse up anew.

    The run log and the quarantine stay, as a record of what was loaded before.
    """
    store.reset_layers(("bronze", "silver", "gold"))
    warehouse_setup(store)


def attach_bronze(store: TableStore, folder: str) -> None:
    """Use the bronze Parquet tables in ``folder`` as the store's bronze layer, uncopied."""
    store.ensure_layers()
    for table in SOURCE_ORDER:
        store.attach("bronze", table, f"{folder.rstrip('/')}/{table}.parquet", struct(BRONZE[table]))
    _create_logs(store)


# -- quarantine ----------------------------------------------------------------------

def _in_files(files: str) -> Column:
    """Whether a line is from one of the files whose path holds ``files``."""
    return F.concat(F.lit("/"), F.col("file_name")).contains(files)


def quarantine(store: TableStore, bad: dict[str, DataFrame]) -> dict[str, int]:
    """Replace the quarantined lines of some files; returns how many each key has now.

    ``bad`` maps files to their bad lines. A key is a piece of the files' paths, such as
    ``/batch_0001/source_crm/cust_info.csv`` for one file, ``/source_crm/cust_info.csv`` for
    all files of a source or the empty text for all files. Each key is a part of the table.
    Only a part that also holds other files' lines is written again, without these.
    """
    store.create_empty("audit", "quarantine", struct(QUARANTINE_SCHEMA))
    columns = [c.split()[0] for c in QUARANTINE_SCHEMA.split(", ")]
    added = {files: lines.select(*columns) for files, lines in bad.items()}
    removed = []
    for part, folder in store.parts("audit", "quarantine").items():
        inside = [files for files in bad if files in part]
        around = [files for files in bad if part in files and files != part]
        if inside:
            removed.append(part)
        elif around:
            rest = store.spark.read.schema(struct(QUARANTINE_SCHEMA)).parquet(folder)
            for files in around:
                rest = rest.where(~_in_files(files))
            added[part] = rest
    rows = store.replace_parts("audit", "quarantine", removed, added)
    return {files: rows[files] for files in bad}


def quarantine_all(store: TableStore, lines: DataFrame) -> DataFrame:
    """Quarantine every bad line of every delivered file; returns the quarantine table."""
    quarantine(store, {"": landing.bad_lines(lines)})
    return store.table("audit", "quarantine")


def load_delivery(store: TableStore, lines: DataFrame, source: landing.Source) -> DataFrame:
    """Good rows of every delivered file of one source; its bad lines are quarantined."""
    quarantine(store, {source.suffix: landing.bad_lines(lines, source)})
    return landing.good_rows(lines, source)


# -- bronze --------------------------------------------------------------------------

def batch_files(lines: DataFrame, batch: str) -> set[str]:
    """Names of the delivered files of one batch (a handful per batch)."""
    prefix = batch.rstrip("/") + "/"
    names = lines.where(F.col("file_name").startswith(prefix)).select("file_name").distinct()
    return {r[0] for r in names.collect()}


def load_bronze(
    store: TableStore, lines: DataFrame, batch: str, max_rejected: int | None = None
) -> DataFrame:
    """Replace each bronze table with the good rows of the batch's file for it.

    Sources are loaded CRM first. A source without a file in the batch keeps its
    table. Bad lines go to quarantine; with ``max_rejected`` a file with more bad
    lines than that fails the load after its bad lines are quarantined. Returns one
    row per source: table_name, file_name, status (``loaded`` or ``missing``),
    rows_loaded and rows_rejected.
    """
    present = batch_files(lines, batch)
    parsed = {}
    for table in SOURCE_ORDER:
        source = landing.SOURCES[table]
        file_name = f"{batch.rstrip('/')}{source.suffix}"
        if file_name in present:
            rows = landing.parse(lines.where(F.col("file_name") == file_name), source)
            parsed[table] = (file_name, rows)
    return _load_parsed(store, batch, parsed, max_rejected)


def load_bronze_files(
    store: TableStore, root: str, batch: str, max_rejected: int | None = None
) -> DataFrame:
    """``load_bronze`` for a delivery stored as CSV files under ``root/<batch>/``.

    Quarantined lines keep their file path; their line numbers are unknown (NULL).
    """
    spark = store.spark
    parsed = {}
    for table in SOURCE_ORDER:
        source = landing.SOURCES[table]
        pattern = csv_files.source_pattern(root, source, batch)
        if not _exists(spark, pattern):
            continue
        rows = csv_files.read_files(spark, pattern, source).select(
            F.col("file_path").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"), "*"
        ).drop("file_path")
        parsed[table] = (pattern, rows)
    return _load_parsed(store, batch, parsed, max_rejected)


def _exists(spark: SparkSession, pattern: str) -> bool:
    try:
        spark.read.text(pattern).schema
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def _load_parsed(store: TableStore, batch: str, parsed: dict, max_rejected: int | None) -> DataFrame:
    warehouse_setup(store)
    log = RunLog(store, "bronze")
    batch_started = time.time()
    loaded, rejects = [], {}
    failure = None
    for i, table in enumerate(SOURCE_ORDER):
        started = time.time()
        if table not in parsed:
            log.record(table, "missing", started)
            continue
        file_name, rows = parsed[table]
        names = [n for n, _ in landing.SOURCES[table].fields]
        good = rows.where(F.col("reason").isNull()).select(*names)
        try:
            written = store.replace("bronze", table, good, checked=True)
        except Exception as exc:
            log.record(table, "failed", started, file_name=file_name, error=str(exc))
            for later in SOURCE_ORDER[i + 1:]:
                log.record(later, "skipped", None)
            failure = LoadError(f"bronze load of {table} failed: {exc}", log.records)
            failure.__cause__ = exc
            break
        files = f"/{batch.strip('/')}{landing.SOURCES[table].suffix}"
        loaded.append((table, file_name, files, written, started, time.time()))
        rejects[files] = rows.where(F.col("reason").isNotNull())
    # Bad lines of every loaded file are quarantined in one write.
    rejected = {}
    try:
        rejected = quarantine(store, rejects) if rejects else {}
    except Exception as exc:
        log.record("quarantine", "failed", batch_started, error=str(exc))
        failure = failure or LoadError(f"quarantine of {batch} failed: {exc}", log.records)
        failure.__cause__ = failure.__cause__ or exc
    for table, file_name, files, written, started, ended in loaded:
        n_bad = rejected.get(files)
        log.record(table, "loaded", started, written, n_bad, file_name, ended=ended)
        if failure is None and max_rejected is not None and n_bad > max_rejected:
            failure = LoadError(f"{file_name} has {n_bad} bad lines, more than {max_rejected}", log.records)
    total = sum(written for *_, written, _, _ in loaded)
    log.record(None, "failed" if failure else "loaded", batch_started, total, sum(rejected.values()))
    log.flush()
    if failure is not None:
        raise failure
    outcome = {r["table_name"]: r for r in log.records}
    summary = [
        (t, outcome[t]["file_name"], outcome[t]["status"], outcome[t]["rows_written"], outcome[t]["rows_rejected"])
        for t in SOURCE_ORDER
    ]
    return _summary(
        store.spark, summary,
        "table_name string, file_name string, status string, rows_loaded bigint, rows_rejected bigint",
    )


def replace_bronze(store: TableStore, table: str, rows: DataFrame) -> str:
    """Replace a bronze table by ``rows`` if they fit its declared columns and text length.

    Returns 'replaced' or 'refused'. A refusal is logged with its reason, writes nothing and
    leaves the table's rows and types as they were.
    """
    log = RunLog(store, "bronze")
    started = time.time()
    try:
        log.record(table, "replaced", started, store.replace("bronze", table, rows))
    except TableMismatch as mismatch:
        log.record(table, "refused", started, error=str(mismatch))
    log.flush()
    return log.records[0]["status"]


def append_delivery(
    store: TableStore, lines: DataFrame, batch: str, table: str = "crm_sales_details"
) -> DataFrame:
    """Append the good rows of one batch file to a bronze table, matching columns by name."""
    source = landing.SOURCES[table]
    file_name = f"{batch.rstrip('/')}{source.suffix}"
    log = RunLog(store, "bronze")
    started = time.time()
    parsed = landing.parse(lines.where(F.col("file_name") == file_name), source)
    good = parsed.where(F.col("reason").isNull()).select(*[n for n, _ in source.fields])
    rows = store.append("bronze", table, good)
    files = f"/{file_name}"
    rejected = quarantine(store, {files: parsed.where(F.col("reason").isNotNull())})
    log.record(table, "appended", started, rows, rejected[files], file_name)
    log.flush()
    return store.table("bronze", table)


# -- silver --------------------------------------------------------------------------

def current_time() -> str:
    """The time of a load that names none, in UTC."""
    return datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S")


def load_silver(store: TableStore, as_of: str | datetime | None = None, strict: bool = False) -> DataFrame:
    """Replace the six silver tables with the cleaned bronze tables, in source order.

    Every row is stamped ``dwh_load_date = as_of``, by default the current time. With ``strict`` an impossible
    sales date fails the load. The first failing table stops the run: earlier
    tables stay refreshed, it and the later ones keep their previous rows, the
    error is logged and ``LoadError`` is raised. Returns table_name, status and
    rows_written per table.
    """
    records = _load_silver(store, as_of, strict)
    summary = [(r["table_name"], r["status"], r["rows_written"]) for r in records if r["table_name"]]
    return _summary(store.spark, summary, "table_name string, status string, rows_written bigint")


def _load_silver(store: TableStore, as_of, strict: bool) -> list[dict]:
    as_of = as_of or current_time()
    log = RunLog(store, "silver")
    batch_started = time.time()
    for i, table in enumerate(SOURCE_ORDER):
        started = time.time()
        try:
            bronze = store.table("bronze", table)
            if table == "crm_sales_details":
                df = silver.silver_sales(bronze, as_of, strict=strict)
            else:
                df = silver.TRANSFORMS[table](bronze, as_of)
            rows = store.replace("silver", table, df)
        except Exception as exc:
            log.record(table, "failed", started, error=str(exc))
            for later in SOURCE_ORDER[i + 1:]:
                log.record(later, "skipped", None)
            log.record(None, "failed", batch_started)
            log.flush()
            raise LoadError(f"silver load of {table} failed: {exc}", log.records) from exc
        log.record(table, "loaded", started, rows)
    log.record(None, "loaded", batch_started)
    log.flush()
    return log.records


# -- gold ----------------------------------------------------------------------------

def publish_gold(store: TableStore, **join_options) -> DataFrame:
    """Write the two dimensions and the fact from one snapshot of silver.

    Silver versions are immutable folders, so reading the current ones is a
    snapshot. The dimensions are written first and the fact is built from the
    written dimensions, so every fact key resolves to exactly one dimension row.
    The three tables are repointed together only after all writes succeeded.
    """
    snapshot = {t: store.table("silver", t) for t in SOURCE_ORDER}
    w = Warehouse(silver_tables=snapshot.__getitem__, join_options=join_options)
    log = RunLog(store, "gold")
    started = time.time()
    written = []

    def stage(table: str, df: DataFrame) -> Staged:
        staged = store.stage("gold", table, df)
        written.append(time.time())
        return staged

    try:
        dc = stage("dim_customers", w.dim_customers)
        dp = stage("dim_products", w.dim_products)
        fact = gold.fact_sales(
            snapshot["crm_sales_details"], store.read_staged(dc), store.read_staged(dp),
            customer_rows=dc.rows, product_rows=dp.rows, numbered=True, **join_options,
        )
        fs = stage("fact_sales", fact)
        store.commit(dc, dp, fs)
    except Exception as exc:
        log.record(None, "failed", started, error=str(exc))
        log.flush()
        raise LoadError(f"gold publish failed: {exc}", log.records) from exc
    for s, begun, ended in zip((dc, dp, fs), [started, *written], written):
        log.record(s.table, "loaded", begun, s.rows, ended=ended)
    log.record(None, "loaded", started, dc.rows + dp.rows + fs.rows)
    log.flush()
    return _summary(
        store.spark, [(s.table, s.rows) for s in (dc, dp, fs)], "object_name string, row_count bigint"
    )


def gold_warehouse(store: TableStore, as_of: str | datetime = STANDARD_AS_OF) -> Warehouse:
    """A warehouse over the store's tables: bronze and silver as stored, gold as published."""
    w = Warehouse(
        bronze=lambda t: store.table("bronze", t),
        as_of=as_of,
        silver_tables=lambda t: store.table("silver", t),
    )
    for name in GOLD_TABLES:
        w.__dict__[name] = store.table("gold", name)
    w.fact_published = True
    return w


# -- whole runs ----------------------------------------------------------------------

def full_refresh(
    store: TableStore,
    lines: DataFrame | None,
    batch: str,
    as_of: str | datetime | None = None,
    delivery_root: str | None = None,
) -> DataFrame:
    """Delivered batch to gold: bronze, then silver, then gold; a failure stops the run.

    The batch comes from delivered ``lines``, or from CSV files under
    ``delivery_root`` when that is given. Returns the row count of each of the
    fifteen tables written or kept.
    """
    warehouse_setup(store)
    if delivery_root is not None:
        load_bronze_files(store, delivery_root, batch)
    else:
        load_bronze(store, lines, batch)
    load_silver(store, as_of)
    publish_gold(store)
    return _summary(store.spark, table_counts(store), "layer string, table_name string, row_count bigint")


def table_counts(store: TableStore) -> list[tuple[str, str, int]]:
    """(layer, table, rows) of every bronze, silver and gold table that exists."""
    layers = (("bronze", SOURCE_ORDER), ("silver", SOURCE_ORDER), ("gold", GOLD_TABLES))
    return [
        (layer, table, store.table(layer, table).count())
        for layer, tables in layers
        for table in tables
        if store.exists(layer, table)
    ]


def restart_after_failure(store: TableStore) -> DataFrame:
    """Load silver, fail a strict reload, then rerun it, reporting every table's outcome.

    Run 0 loads with as_of 2026-01-01; run 1 reloads with as_of 2026-01-02 in strict
    mode, which fails at the sales table if any sales date names no calendar day;
    run 2 reruns normally. Returns run, table_name, status and rows_written.
    """
    runs = [("2026-01-01 00:00:00", False), ("2026-01-02 00:00:00", True), ("2026-01-02 00:00:00", False)]
    rows = []
    for run, (as_of, strict) in enumerate(runs):
        try:
            records = _load_silver(store, as_of, strict)
        except LoadError as err:
            records = err.log
        outcome = {r["table_name"]: (r["status"], r["rows_written"]) for r in records if r["table_name"]}
        for table in SOURCE_ORDER:
            status, written = outcome.get(table, ("skipped", None))
            rows.append((run, table, status, written if status == "loaded" else None))
    return _summary(store.spark, rows, "run int, table_name string, status string, rows_written bigint")

