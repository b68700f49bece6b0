"""Helpers comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("apps", "app_updates", "hover_events", "column_labels", "export_files")


def duckdb_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            return round(v.timestamp(), 6)
        return round(v.timestamp(), 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(normalize(x) for x in v)
    return v


def _close(a, b, rel=1e-7, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 4)) if isinstance(v, float) else repr(v)) for v in row)


def rows_match(spark_rows, duck_rows, rel=1e-7):
    """Compare two row multisets, floats within tolerance. Returns (ok, message)."""
    a = sorted((tuple(normalize(x) for x in r) for r in spark_rows), key=_key)
    b = sorted((tuple(normalize(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        if not _close(x, y, rel):
            return False, f"row {i}: {x} != {y}"
    return True, ""
