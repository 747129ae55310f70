"""Builders for small event tables used by the tests."""

from __future__ import annotations

import datetime as dt

from clickpulse.schemas import PRODUCT_WINDOW_METRICS, SESSION_METRICS, USER_EVENTS

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def events_df(spark, rows):
    """rows: dicts with any user_events columns; offsets default to the row position."""
    full = []
    for i, r in enumerate(rows):
        t = r.get("event_time", at(r["t"]) if "t" in r else T0)
        full.append((
            r.get("event_id", f"event-{i}"), r.get("user_id"), r.get("session_id"), r.get("event_type"),
            r.get("product_id"), r.get("category_id"), r.get("price"), r.get("metadata"), t, r.get("source_ip"),
            r.get("log_partition", 0), r.get("log_offset", i), r.get("record_time", t),
        ))
    return spark.createDataFrame(full, USER_EVENTS)


def stored_products_df(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_WINDOW_METRICS)


def stored_sessions_df(spark, rows):
    return spark.createDataFrame(rows, SESSION_METRICS)


def utc(ts: dt.datetime) -> dt.datetime:
    """Collected timestamps are naive local time; make them aware UTC."""
    if ts is None:
        return None
    return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.astimezone().astimezone(dt.timezone.utc)


def secs(ts: dt.datetime) -> float:
    return round((utc(ts) - T0).total_seconds(), 3)
