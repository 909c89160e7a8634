"""A versioned table store on plain Parquet.

Every write goes to a new version folder, ``<root>/<layer>/<table>/<version>``, and
the table is only repointed to it once the write has succeeded, so a failed load
leaves the previous rows readable. A table's current content is a list of such
folders: a full refresh replaces the list with one new folder, an append adds one.
Existing Parquet data can be attached as a table without copying it.

Tables are also published in the session catalog as views, so they can be queried with
SQL. Every store has a namespace of its own there: its views lie in databases named
``<namespace>_<layer>``, and two warehouses in one session never take each other's names.
A view that reads such a view, see ``create_view``, always shows the table's current rows.

A table can be kept in named parts, such as one per delivered file; ``replace_parts``
exchanges some of them and leaves the rest where they are. A durable store also appends a commit record under
``<root>/_commits`` each time tables are repointed, after their data is written, so
``TableStore.open`` can rebuild the current tables in a later session; versions that
were written but never committed are ignored. Old versions stay until an operator removes
them; only ``drop_replaced`` deletes some, for data that must not be kept.
"""

from __future__ import annotations

import hashlib
import json
import re
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

LAYERS = ("bronze", "silver", "gold", "audit")

_COMMIT_SCHEMA = StructType.fromJson({
    "type": "struct",
    "fields": [
        {"name": "layer", "type": "string", "nullable": True, "metadata": {}},
        {"name": "table", "type": "string", "nullable": True, "metadata": {}},
        {"name": "version", "type": "string", "nullable": True, "metadata": {}},
        {"name": "paths", "type": {"type": "array", "elementType": "string", "containsNull": True},
         "nullable": True, "metadata": {}},
        {"name": "schema", "type": "string", "nullable": True, "metadata": {}},
        {"name": "committed", "type": "long", "nullable": True, "metadata": {}},
        {"name": "max_text_length", "type": "integer", "nullable": True, "metadata": {}},
        {"name": "parts", "type": {"type": "array", "elementType": "string", "containsNull": True},
         "nullable": True, "metadata": {}},
    ],
})


class TableMismatch(TypeError):
    """Rows that do not fit the declared columns of their table; nothing was written."""


@dataclass
class _Table:
    schema: StructType
    paths: list[str] = field(default_factory=list)
    version: str | None = None
    max_text_length: int | None = None
    #: The part that each path holds, in tables kept in parts.
    parts: list[str] = field(default_factory=list)


@dataclass
class Staged:
    """A written but unpublished table version."""

    layer: str
    table: str
    entry: _Table
    rows: int


def default_namespace(root: str) -> str:
    """A namespace for the store at ``root``: its folder's name and a digest of the whole path."""
    name = re.sub("[^a-z0-9]+", "_", root.rstrip("/").rsplit("/", 1)[-1].lower()).strip("_")
    return f"{name or 'store'}_{hashlib.sha256(root.encode()).hexdigest()[:8]}"


def new_version() -> str:
    """A folder name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables of a warehouse under one root folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        register_views: bool = True,
        durable: bool = False,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace or default_namespace(self.root)
        self.register_views = register_views
        self.durable = durable
        self._tables: dict[tuple[str, str], _Table] = {}
        #: Folders written by this object, and those that commit records of earlier ones name.
        self._written: set[str] = set()
        self._earlier: set[str] = set()

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, register_views: bool = True, namespace: str | None = None
    ) -> "TableStore":
        """A durable store over ``root`` with the tables its commit records name.

        Only a missing folder makes a new store; an unreadable record raises.
        """
        store = cls(spark, root, register_views, durable=True, namespace=namespace)
        try:
            commits = spark.read.schema(_COMMIT_SCHEMA).option("mode", "FAILFAST")
            records = commits.json(f"{store.root}/_commits/*").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            records = []
        latest: dict[tuple[str, str], object] = {}
        for r in sorted(records, key=lambda r: (r.committed, r.version)):
            latest[(r.layer, r.table)] = r
            store._earlier.update(r.paths)
        for (layer, table), r in latest.items():
            if r.schema is None:  # dropped
                continue
            schema = StructType.fromJson(json.loads(r.schema))
            entry = _Table(schema, list(r.paths), r.version, r.max_text_length, list(r.parts or []))
            store._publish(layer, table, entry, record=False)
        return store

    # -- layers -------------------------------------------------------------------
    def database(self, layer: str) -> str:
        """The catalog database that holds a layer's views."""
        return f"{self.namespace}_{layer}"

    def view_name(self, layer: str, table: str) -> str:
        """The name of a table's view in SQL."""
        return f"{self.database(layer)}.{table}"

    def ensure_layers(self, layers=LAYERS) -> None:
        """Create the layers' catalog databases if they are missing."""
        if self.register_views:
            for layer in layers:
                self._create_layer(layer)

    def _create_layer(self, layer: str) -> None:
        """The layer's database, kept under the store root, not the working folder."""
        name = self.database(layer)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{self.root}/_catalog/{layer}.db'")

    def reset_layers(self, layers=LAYERS) -> None:
        """Drop all tables and views of ``layers`` and create the layers anew, empty.

        Only this store's own names go; the version folders stay on storage.
        """
        dropped = [key for key in self._tables if key[0] in layers]
        self._record([(*key, None) for key in dropped])
        for key in dropped:
            del self._tables[key]
        if self.register_views:
            for layer in layers:
                self.spark.sql(f"DROP DATABASE IF EXISTS {self.database(layer)} CASCADE")
        self.ensure_layers(layers)

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Define a view by a query over other views of the store.

        The query is resolved each time that the view is read, so it follows its tables
        when they are replaced. Views live as long as the session's catalog keeps them.
        """
        self._create_layer(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(layer, name)} AS {query}")

    # -- reading ------------------------------------------------------------------
    def exists(self, layer: str, table: str) -> bool:
        return (layer, table) in self._tables

    def table(self, layer: str, table: str) -> DataFrame:
        """The current rows of a table."""
        entry = self._tables[(layer, table)]
        reader = self.spark.read.schema(entry.schema)
        if not entry.paths:
            return self.spark.createDataFrame([], entry.schema)
        return reader.parquet(*entry.paths)

    def version(self, layer: str, table: str) -> str | None:
        return self._tables[(layer, table)].version

    def tables(self, layer: str) -> list[str]:
        """The names of a layer's tables."""
        return [table for owner, table in self._tables if owner == layer]

    def parts(self, layer: str, table: str) -> dict[str, str]:
        """The folder of each part of a table kept in parts."""
        entry = self._tables[(layer, table)]
        return dict(zip(entry.parts, entry.paths))

    def paths(self, layer: str, table: str) -> list[str]:
        return list(self._tables[(layer, table)].paths)

    # -- writing ------------------------------------------------------------------
    def _fitted(self, layer: str, table: str, df: DataFrame, checked: bool) -> DataFrame:
        """``df`` in the declared column order; raises ``TableMismatch`` if it does not fit.

        All of it is checked before anything is written: names and types against the plan,
        text lengths in one pass over the rows, unless they are known to be ``checked``.
        """
        current = self._tables.get((layer, table))
        if current is None:
            return df
        name = f"{layer}.{table}"
        declared = {f.name: f.dataType for f in current.schema.fields}
        given = {f.name: f.dataType for f in df.schema.fields}
        if len(given) != len(df.columns):
            raise TableMismatch(f"{name}: a column is given twice")
        for problem, columns in (
            ("lacks", declared.keys() - given.keys()),
            ("does not know", given.keys() - declared.keys()),
            ("has other types for", {c for c in declared.keys() & given.keys() if declared[c] != given[c]}),
        ):
            if columns:
                raise TableMismatch(f"{name} {problem} {', '.join(sorted(columns))}")
        limit = current.max_text_length
        texts = [c for c, kind in declared.items() if isinstance(kind, StringType)]
        if limit is not None and texts and not checked:
            longest = df.agg(*[F.max(F.length(c)).alias(c) for c in texts]).first()
            long = [f"{c} ({longest[c]})" for c in texts if (longest[c] or 0) > limit]
            if long:
                raise TableMismatch(f"{name} has text longer than {limit} characters: {', '.join(long)}")
        return df.select(*declared)

    def _write(self, layer: str, table: str, df: DataFrame) -> tuple[str, str, int]:
        version = new_version()
        path = f"{self.root}/{layer}/{table}/{version}"
        observed = Observation(f"rows_{layer}_{table}_{version[-8:]}")
        df.observe(observed, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return version, path, int(observed.get["rows"])

    def replace(self, layer: str, table: str, df: DataFrame, checked: bool = False) -> int:
        """Replace all rows of a table with ``df``; returns the rows written.

        An existing table keeps its declared columns, types and text length: rows that do
        not fit raise ``TableMismatch`` and nothing is written. Set ``checked`` for text
        whose length was tested already, which spares a pass over the rows.
        """
        df = self._fitted(layer, table, df, checked)
        version, path, rows = self._write(layer, table, df)
        self._publish(layer, table, _Table(df.schema, [path], version, self._limit(layer, table)))
        return rows

    def replace_parts(self, layer: str, table: str, removed: list[str], added: dict[str, DataFrame]) -> dict[str, int]:
        """Exchange parts of a table kept in parts; all other parts stay where they are.

        Returns the rows of each added part. All of them are written by one job.
        """
        current = self._tables[(layer, table)]
        version = new_version()
        folder = f"{self.root}/{layer}/{table}/{version}"
        rows: dict[str, int] = {}
        if added:
            seen, whole = {}, None
            for number, (part, df) in enumerate(added.items()):
                seen[part] = Observation(f"part_{number}_{version[-8:]}")
                fitted = self._fitted(layer, table, df, checked=True)
                frame = fitted.observe(seen[part], F.count(F.lit(1)).alias("rows")).withColumn("__part", F.lit(number))
                whole = frame if whole is None else whole.unionByName(frame)
            whole.write.mode("errorifexists").partitionBy("__part").parquet(folder)
            rows = {part: int(observed.get["rows"]) for part, observed in seen.items()}
            self._written.update(f"{folder}/__part={i}" for i, part in enumerate(added) if rows[part])
        kept = [(part, path) for part, path in zip(current.parts, current.paths) if part not in {*removed, *added}]
        # A part without rows has no folder.
        kept += [(part, f"{folder}/__part={i}") for i, part in enumerate(added) if rows[part]]
        self._publish(layer, table, _Table(
            current.schema, [path for _, path in kept], version, current.max_text_length, [part for part, _ in kept]
        ))
        return rows

    def _limit(self, layer: str, table: str) -> int | None:
        current = self._tables.get((layer, table))
        return current.max_text_length if current else None

    def append(self, layer: str, table: str, df: DataFrame) -> int:
        """Add ``df``'s rows to a table, matching columns by name; types are cast."""
        current = self._tables.get((layer, table))
        if current is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in current.schema.fields])
            df = self._fitted(layer, table, df, checked=False)
        version, path, rows = self._write(layer, table, df)
        paths = (current.paths if current else []) + [path]
        schema = current.schema if current else df.schema
        self._publish(layer, table, _Table(schema, paths, version, self._limit(layer, table)))
        return rows

    def attach(self, layer: str, table: str, path: str, schema: StructType | None = None) -> None:
        """Use existing Parquet data at ``path`` as a table's rows, without copying it.

        The table keeps its text limit for later writes; the attached rows are not checked.
        """
        if schema is None:
            schema = self.spark.read.parquet(path).schema
        self._publish(layer, table, _Table(schema, [path], f"attached:{path}", self._limit(layer, table)))

    def create_empty(
        self, layer: str, table: str, schema: StructType, max_text_length: int | None = None
    ) -> None:
        """Create an empty typed table, unless it already exists.

        With ``max_text_length`` every later write fails, leaving the table as it
        was, if a text value is longer than that many characters.
        """
        if not self.exists(layer, table):
            self._publish(layer, table, _Table(schema, [], None, max_text_length))

    def stage(self, layer: str, table: str, df: DataFrame, add: bool = False) -> "Staged":
        """Write a table's next version without publishing it yet.

        With ``add`` that version holds the present rows as well, which stay where they are.
        """
        df = self._fitted(layer, table, df, checked=False)
        kept = self.paths(layer, table) if add else []
        version, path, rows = self._write(layer, table, df)
        return Staged(layer, table, _Table(df.schema, [*kept, path], version, self._limit(layer, table)), rows)

    def read_staged(self, staged: "Staged") -> DataFrame:
        """The rows that were written for a staged version."""
        return self.spark.read.schema(staged.entry.schema).parquet(staged.entry.paths[-1])

    def commit(self, *staged: "Staged") -> None:
        """Publish staged versions together, after all of them were written."""
        self._record([(s.layer, s.table, s.entry) for s in staged])
        for s in staged:
            self._publish(s.layer, s.table, s.entry, record=False)

    def drop_replaced(self) -> list[str]:
        """Delete the table versions that this object wrote and has since replaced.

        Frames that still read them fail from then on. Returns the replaced folders that are
        not its own, those of earlier sessions, which an operator has to remove.
        """
        current = {path for entry in self._tables.values() for path in entry.paths}
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for folder in self._written - current:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)
        self._written &= current
        return sorted(self._earlier - current)

    def _record(self, entries: list[tuple[str, str, _Table | None]]) -> None:
        if not self.durable or not entries:
            return
        now = time.time_ns()
        rows = [
            (layer, table, e.version, e.paths, e.schema.json(), now, e.max_text_length, e.parts)
            if e
            else (layer, table, new_version(), [], None, now, None, [])
            for layer, table, e in entries
        ]
        df = self.spark.createDataFrame(rows, _COMMIT_SCHEMA)
        df.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{new_version()}")

    def _publish(self, layer: str, table: str, entry: _Table, record: bool = True) -> None:
        if record:
            self._record([(layer, table, entry)])
        self._tables[(layer, table)] = entry
        if not self.register_views:
            return
        self._create_layer(layer)
        if entry.paths:
            body = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in entry.paths)
        else:
            cols = ", ".join(
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in entry.schema.fields
            )
            body = f"SELECT {cols} WHERE false"
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.view_name(layer, table)} AS {body}")
