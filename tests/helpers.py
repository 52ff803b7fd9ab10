"""Comparison helpers for tests: run expected-result SQL on DuckDB over the same Parquet
tables and compare row multisets, with a relative tolerance for doubles."""

from __future__ import annotations

import math
from datetime import timezone
from pathlib import Path

import duckdb

TABLES = ("readings", "reading_lines", "station_summaries", "page_dump", "adjacency",
          "rank_snapshots")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return ("f", value)
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dict):
        return ("l", tuple(_norm(v) for v in value.values()))
    if hasattr(value, "asDict"):
        return ("l", tuple(_norm(v) for v in value))
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return ("v", value.astimezone(timezone.utc).replace(tzinfo=None))
    return ("v", value)


def _close(a, b, rel):
    if a[0] != b[0]:
        return False
    if a[0] == "f":
        x, y = a[1], b[1]
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return x == y or abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(p, q, rel) for p, q in zip(a[1], b[1]))
    return a[1] == b[1]


def _key(row):
    return tuple(repr(v[1]) if v[0] != "f" else f"{round(v[1], 6) if not math.isnan(v[1]) else 'nan'}"
                 for v in row)


def assert_same_rows(actual_rows, expected_rows, rel=1e-9):
    """Compare two row collections as multisets of tuples."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected_rows), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), (
            f"rows differ: {x} vs {y}")


def compare_with_sql(df, sql: str, folder: str, rel=1e-9):
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in df.collect()], expected, rel)
