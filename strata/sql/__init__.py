"""Expected results as DuckDB SQL over the bronze tables.

Each ``<name>.sql`` file is one SELECT computing the relation ``name`` from the
bronze tables (registered as views under their own names) and from other relations
listed on its ``-- uses:`` line. ``statement(name)`` inlines those as common table
expressions, giving one self-contained query. Tests run these statements in DuckDB
and compare them with the Spark jobs, so each rule is stated twice, independently.

A relation without a file here, such as ``silver_products``, has to be registered as a
table before the statements that use it run; ``self_contained`` tells them apart.

Parameters appear as ``:as_of``, ``:k``, ``:n``, ``:id`` and ``:batch``.
"""

from __future__ import annotations

import re
from importlib import resources

DEFAULTS = {
    "as_of": "2026-01-01 00:00:00",
    "k": 10,
    "n": 5,
    "id": 11000,
    "batch": "batch_0001",
}


def names() -> list[str]:
    """All relations with an SQL statement."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def body(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _stated(name: str) -> bool:
    return resources.files(__package__).joinpath(f"{name}.sql").is_file()


def self_contained(name: str) -> bool:
    """Whether the bronze tables are all that a relation's statement reads."""
    return _stated(name) and all(self_contained(dep) for dep in uses(name))


def _uses_of(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def uses(name: str) -> list[str]:
    return _uses_of(body(name))


def _dependencies(name: str, seen: list[str]) -> list[str]:
    for dep in uses(name):
        if dep not in seen and _stated(dep):
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def _bind(sql: str, params: dict) -> str:
    for key, value in params.items():
        literal = f"'{value}'" if isinstance(value, str) else str(value)
        sql = re.sub(rf"(?<![:\w]):{key}\b", literal, sql)
    return sql


def statement(name: str, **params) -> str:
    """A complete DuckDB query for ``name``."""
    return compose(body(name), **params)


def compose(text: str, **params) -> str:
    """A complete DuckDB query from a SELECT whose ``-- uses:`` line names relations here."""
    values = {**DEFAULTS, **params}
    seen: list[str] = []
    for dep in _uses_of(text):
        if dep not in seen and _stated(dep):
            _dependencies(dep, seen)
            seen.append(dep)
    ctes = [f"{dep} AS (\n{body(dep).strip()}\n)" for dep in seen]
    main = f"SELECT * FROM (\n{text.strip()}\n) AS result"
    sql = ("WITH " + ",\n".join(ctes) + "\n" + main) if ctes else main
    return _bind(sql, values)
