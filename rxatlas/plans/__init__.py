"""End-to-end analyses. Each function takes a :class:`rxatlas.tables.Tables` bundle and returns a
lazy DataFrame; nothing is collected to the driver.

Beside the modules, ``<name>.sql`` files state what some analyses return as plain SQL over the
input tables (DuckDB dialect). They are an independent check used by the tests, not part of the
Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def check_sql(name: str) -> str:
    """The SQL statement of analysis ``name`` (used to check the Spark result)."""
    return (_HERE / f"{name}.sql").read_text()


def check_sql_names() -> list[str]:
    """Names of the analyses that have a SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
