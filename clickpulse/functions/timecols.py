"""Time arithmetic on timestamp columns, in whole microseconds or milliseconds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS = 1_000_000


def as_timestamp(value: str | dt.datetime | None) -> dt.datetime | None:
    """Parse an ISO-8601 instant (``Z`` or an offset allowed) into an aware UTC datetime."""
    if value is None or isinstance(value, dt.datetime):
        if isinstance(value, dt.datetime) and value.tzinfo is None:
            return value.replace(tzinfo=dt.timezone.utc)
        return value
    parsed = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A timestamp literal for an instant given as ISO-8601 text or a datetime."""
    return F.lit(as_timestamp(value)).cast("timestamp")


def floor_div(col: Column, n: int) -> Column:
    """Floor division by a positive constant, exact for negative values too."""
    return F.call_function("div", col - F.pmod(col, F.lit(n)), F.lit(n))


def epoch_micros(col: Column | str) -> Column:
    return F.unix_micros(F.col(col) if isinstance(col, str) else col)


def epoch_millis(col: Column | str) -> Column:
    return F.unix_millis(F.col(col) if isinstance(col, str) else col)


def floor_time(col: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` holding the timestamp (UTC)."""
    us = epoch_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)))


def add_seconds(col: Column | str, seconds: int | float) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_micros(F.unix_micros(c) + F.lit(int(round(seconds * MICROS))))


def truncate_millis(col: Column | str) -> Column:
    """Drop sub-millisecond digits."""
    return F.timestamp_millis(epoch_millis(col))


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(col) / F.lit(86_400 * MICROS)).cast("int"))
