"""User presence: active users, activation counts and the active-user series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.functions.timecols import MICROS, add_seconds, floor_div, floor_time, ts_lit, utc_date
from clickpulse.operators.records import LOG_POSITION, distinct_records
from clickpulse.schemas import ACTIVE_TTL_SECONDS


def active_users(events: DataFrame, as_of: str | dt.datetime, ttl_seconds: int = ACTIVE_TTL_SECONDS,
                 time_col: str = "event_time") -> DataFrame:
    """Users whose latest event at or before ``as_of`` is less than ``ttl`` old.

    Any event type renews the period; a user expires at exactly ``ttl``. Only
    events in (as_of - ttl, as_of] can make a user active, so that range is
    pushed to the scan, and the max per user aggregates map-side.
    """
    t = F.col(time_col)
    lo = add_seconds(ts_lit(as_of), -ttl_seconds)
    recent = events.where(F.col("user_id").isNotNull() & (t <= ts_lit(as_of)) & (t > lo))
    return recent.groupBy("user_id").agg(F.max(time_col).alias("last_seen"))


def user_activations(events: DataFrame, as_of: str | dt.datetime, ttl_seconds: int = ACTIVE_TTL_SECONDS,
                     chunk_seconds: int = ACTIVE_TTL_SECONDS, time_col: str = "event_time") -> DataFrame:
    """Per user, how often the user became active up to ``as_of``.

    An event activates its user when the user has no earlier event or the
    previous one is at least ``ttl`` earlier; events at the same instant count
    once. Events are first reduced to their bounds per user and time slice. A
    slice is no longer than the ttl, so only its first event can activate, and
    a very active user adds one small row per slice, however many the events.
    """
    t = F.unix_micros(time_col)
    slice_us = max(min(chunk_seconds, ttl_seconds) * MICROS, 1)
    slices = (
        events.where(F.col("user_id").isNotNull() & (F.col(time_col) <= ts_lit(as_of)))
        .groupBy("user_id", floor_div(t, slice_us).alias("slice")).agg(F.min(t).alias("first_t"), F.max(t).alias("last_t"))
    )
    return slices.select("user_id", _begins(ttl_seconds).alias("activates")).groupBy("user_id").agg(
        F.count_if("activates").alias("activations"))


def _begins(ttl_seconds: int) -> Column:
    """Whether a user's slice begins with ``ttl`` or more since the slice before it, or is the first."""
    previous = F.lag("last_t").over(Window.partitionBy("user_id").orderBy("slice"))
    return previous.isNull() | (F.col("first_t") - previous >= ttl_seconds * MICROS)


def minute_of(time_col: str = "event_time") -> Column:
    """The number of the minute, since the epoch, that an event falls in; a minute includes its end, not its start."""
    return floor_div(F.unix_micros(time_col) - F.lit(1), 60 * MICROS)


def presence_at(minutes: DataFrame, as_of_us: int, ttl_seconds: int = ACTIVE_TTL_SECONDS) -> DataFrame:
    """Each user's last activity, activations and activity at ``as_of``, a whole minute.

    ``minutes`` has the first and last event time of each user and minute, in one or several rows.
    """
    if as_of_us % (60 * MICROS):
        raise ValueError("presence is stored by the minute; as_of must be a whole minute")
    bounds = minutes.groupBy("user_id", F.col("minute").alias("slice")).agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"))
    users = bounds.withColumn("activates", _begins(ttl_seconds)).groupBy("user_id").agg(
        F.timestamp_micros(F.max("last_t")).alias("last_seen"), F.count_if("activates").alias("activations"),
        F.max(F.when(F.col("slice") < as_of_us // (60 * MICROS), F.col("last_t"))).alias("until_as_of"))
    recent = F.col("until_as_of") > F.lit(as_of_us - ttl_seconds * MICROS)
    return users.select("user_id", "last_seen", "activations", F.coalesce(recent, F.lit(False)).alias("active"))


def activity_periods(events: DataFrame, ttl_seconds: int = ACTIVE_TTL_SECONDS, time_col: str = "event_time") -> DataFrame:
    """Per user, the periods of activity with their events and purchases.

    An event that comes ``ttl`` or more after the user's previous one begins a
    new period. As with activations, slices no longer than the ttl are added up
    first, so a very active user is spread over all tasks.
    """
    t = F.unix_micros(time_col)
    records = distinct_records(events.where(F.col("user_id").isNotNull()).select(*LOG_POSITION, "user_id", "event_type", time_col))
    slices = records.groupBy("user_id", floor_div(t, ttl_seconds * MICROS).alias("slice")).agg(
        F.min(t).alias("first_t"), F.max(t).alias("last_t"), F.count("*").alias("n"),
        F.count_if(F.col("event_type") == "PURCHASE").alias("purchases"))
    up_to_here = Window.partitionBy("user_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = slices.withColumn("begins", _begins(ttl_seconds).cast("int"))
    numbered = begins.withColumn("period", F.sum("begins").over(up_to_here))
    return numbered.groupBy("user_id", "period").agg(
        F.timestamp_micros(F.min("first_t")).alias("window_start"), F.timestamp_micros(F.max("last_t")).alias("window_end"),
        F.sum("n").alias("event_count"), F.sum("purchases").alias("purchase_count")).drop("period")


def active_user_count(events: DataFrame, as_of: str | dt.datetime, ttl_seconds: int = ACTIVE_TTL_SECONDS,
                      mode: str = "active") -> DataFrame:
    """The one active-user number: active users now, or the sum of activations."""
    if mode == "active":
        return active_users(events, as_of, ttl_seconds).agg(F.count("*").alias("active_users"))
    if mode == "activations":
        return user_activations(events, as_of, ttl_seconds).agg(
            F.coalesce(F.sum("activations"), F.lit(0)).cast("long").alias("active_users"))
    raise ValueError(f"unknown mode {mode!r}; use 'active' or 'activations'")


def _in_windows(panes: DataFrame, values: list[str], window_seconds: int, step_seconds: int) -> DataFrame:
    """Copy each pane's ``values`` into every window [start, start + size) that holds the pane."""
    if window_seconds % step_seconds:
        raise ValueError("window length must be a whole number of steps")
    steps = F.sequence(F.lit(0), F.lit(window_seconds // step_seconds - 1))
    start = F.timestamp_micros(F.unix_micros("pane") - F.col("_k").cast("long") * (step_seconds * MICROS))
    return panes.select(*values, "pane", F.explode(steps).alias("_k")).select(*values, start.alias("window_start"))


def active_users_series(events: DataFrame, window_seconds: int = ACTIVE_TTL_SECONDS, step_seconds: int = 300,
                        time_col: str = "event_time") -> DataFrame:
    """Distinct users per window [start, start + 30 min), a window every 5 minutes.

    Each pane of one step has bitmaps of its users, one for a range of ids.
    Windows join the bitmaps of their panes, so no user is copied into several windows.
    """
    users = F.col("user_id")
    panes = events.where(users.isNotNull()).groupBy(
        floor_time(time_col, step_seconds).alias("pane"), F.bitmap_bucket_number(users).alias("ids")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position(users)).alias("users"))
    windows = _in_windows(panes, ["ids", "users"], window_seconds, step_seconds).groupBy("window_start", "ids").agg(
        F.bitmap_count(F.bitmap_or_agg("users")).alias("users"))
    return windows.groupBy("window_start").agg(F.sum("users").alias("active_users")).select(
        "window_start", add_seconds("window_start", window_seconds).alias("window_end"), "active_users")


def active_users_series_approx(events: DataFrame, window_seconds: int = ACTIVE_TTL_SECONDS, step_seconds: int = 300,
                               lg_config_k: int = 14, time_col: str = "event_time") -> DataFrame:
    """The same series from HyperLogLog sketches, one per pane, merged per window.

    The shuffle carries one sketch per pane and task instead of users, and only
    panes are copied; repeated rows cannot change a sketch. With 2^14 buckets
    the relative standard error is under 1%.
    """
    panes = events.where(F.col("user_id").isNotNull()).groupBy(
        floor_time(time_col, step_seconds).alias("pane")).agg(F.hll_sketch_agg("user_id", lg_config_k).alias("users"))
    return _in_windows(panes, ["users"], window_seconds, step_seconds).groupBy("window_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_active_users")
    ).select("window_start", add_seconds("window_start", window_seconds).alias("window_end"), "approx_active_users")


def user_retention(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Of the users first seen on a day, how many have events so many days later, and their share.

    Days are UTC dates. A user is one row with its dates, however many its events.
    """
    users = events.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.collect_set(utc_date(time_col)).alias("dates"))
    seen = users.select(F.array_min("dates").alias("first_date"), F.explode("dates").alias("date"))
    counts = seen.groupBy("first_date", F.date_diff("date", "first_date").alias("days_later")).agg(F.count("*").alias("users"))
    all_users = F.max("users").over(Window.partitionBy("first_date"))  # those of day 0
    return counts.withColumn("share", F.col("users") / all_users)
