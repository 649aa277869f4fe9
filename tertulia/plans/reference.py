"""Reference SQL: the same answers restated in plain SQL, for testing against DuckDB.

``warehouse.sql`` restates the full load as a chain of common table
expressions over the raw tables; a query's own SQL file reads the warehouse
tables by name, so prefixing it with that chain gives a statement over the
raw tables alone.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).parent
_OPERATORS = _PLANS.parent / "operators"


def _read(path: Path) -> str:
    return path.read_text(encoding="utf-8")


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def warehouse_ctes() -> str:
    return _strip_comments(_read(_PLANS / "warehouse.sql"))


def over_warehouse(query_sql: str) -> str:
    """``query_sql`` (reading warehouse tables by name) as one statement over the raw tables."""
    return f"WITH {warehouse_ctes()}\nSELECT * FROM (\n{query_sql.strip().rstrip(';')}\n) AS result"


def report_sql(name: str) -> str:
    """The reference SQL of a warehouse report, over the raw tables."""
    return over_warehouse(_read(_OPERATORS / "reports_sql" / f"{name}.sql"))


def sql_for(module_dir: str, name: str) -> str:
    """Reference SQL kept beside a module (``operators/<x>_sql`` or ``plans/<x>_sql``), over the raw tables."""
    base = _PLANS.parent / module_dir
    return over_warehouse(_strip_comments(_read(base / f"{name}.sql")))


def raw_sql(module_dir: str, name: str) -> str:
    """Reference SQL kept beside a module that reads the raw tables directly."""
    return _strip_comments(_read(_PLANS.parent / module_dir / f"{name}.sql"))
