"""DataFrame operators of the warehouse.

Besides the Python modules, this folder (and ``telmart/plans``) holds one
``<query>.sql`` file per query whose expected result plain SQL can state.
They are written for DuckDB over the raw tables registered as views under
their own names, and serve as independent reference results in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_SQL_DIRS = (_HERE, _HERE.parent / "plans")


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for d in _SQL_DIRS for p in d.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    for d in _SQL_DIRS:
        path = d / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)
