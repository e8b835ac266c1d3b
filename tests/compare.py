"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb

TABLES = ("event_rows", "landing_files", "feature_windows")


def canonical(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value)
    if isinstance(value, Decimal):
        return format(value.normalize(), "f") if value != 0 else "0"
    if isinstance(value, float):
        return f"{value:.9g}"
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def canonical_rows(rows) -> list[tuple[str, ...]]:
    return [tuple(canonical(v) for v in row) for row in rows]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    columns, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == columns, f"columns differ: {df.columns} vs {columns}"
    actual = canonical_rows(df.collect())
    expected = canonical_rows(expected)
    if not ordered:
        actual, expected = sorted(actual), sorted(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} expected"
    mismatches = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"
