"""Result comparison helpers for tests."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

from telmart.sources.schemas import RAW_TABLES, REPORT_SCHEMAS

VIEW_TABLES = (*RAW_TABLES, *REPORT_SCHEMAS, "crew_payloads")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table registered as a view."""
    con = duckdb.connect()
    for name in VIEW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, _dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, _dt.date):
        return ("dt", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("i", v)
    return ("o", v)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(actual, expected, label: str = "") -> None:
    a, e = normalise(actual), normalise(expected)
    if a != e:
        sa, se = set(a), set(e)
        raise AssertionError(
            f"{label}: {len(a)} rows vs {len(e)} expected; "
            f"extra={sorted(sa - se, key=repr)[:5]} missing={sorted(se - sa, key=repr)[:5]}")
