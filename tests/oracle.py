"""Comparing a job's rows with the rows of its reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["properties", "hits", "report_files", "raw_rows", "warehouse_rows", "report_specs", "report_responses"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    """A comparable, hashable form of a value from Spark or DuckDB."""
    if isinstance(v, dt.datetime):
        # Spark returns naive local times and DuckDB aware ones; compare in UTC.
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v.asDict().values())
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())
