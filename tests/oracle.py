"""Compare a query's DataFrame with DuckDB SQL over the same parquet tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["user_events", "event_log", "ingest_requests", "dead_letter_log", "product_window_metrics",
          "session_metrics", "metric_write_log"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.astimezone()
        return v.astimezone(dt.timezone.utc).isoformat()
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def compare(df, con, sql: str) -> tuple[int, list]:
    """Rows of ``df`` restricted to the SQL's columns, and the differences as a sorted multiset."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    expected = sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)
    got = sorted((tuple(_norm(v) for v in r) for r in df.select(*cols).collect()), key=_key)
    diffs = [(g, e) for g, e in zip(got, expected) if g != e]
    if len(got) != len(expected):
        diffs.append(("row count", len(got), len(expected)))
    return len(got), diffs[:5]
