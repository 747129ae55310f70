"""Gap-based sessions per session id.

Events are first aggregated per (session id, time slice). A slice is no longer
than the gap, so all its events belong to one session, and a session id that
holds a large share of all events ships one partial row per slice and task.
Only those small rows are then ordered per session id to find the gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.functions.timecols import MICROS, floor_div, utc_date
from clickpulse.operators.records import LOG_POSITION, distinct_records
from clickpulse.schemas import SESSION_GAP_SECONDS


def _slice_of(t: Column, gap_seconds: int, slice_seconds: int) -> Column:
    return floor_div(t, max(min(slice_seconds, gap_seconds) * MICROS, 1))


def session_slices(events: DataFrame, values: list[Column], gap_seconds: int, slice_seconds: int,
                   time_col: str) -> DataFrame:
    """One row per session id and slice: ``values`` over its events and its bounds, ``first_t`` and ``last_t``.

    ``values`` may use the columns of ``events`` and ``t``, the time in microseconds.
    """
    t = F.unix_micros(time_col)
    sliced = events.withColumn("t", t).groupBy("session_id", _slice_of(t, gap_seconds, slice_seconds).alias("slice"))
    return sliced.agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"), *values)


def number_sessions(slices: DataFrame, gap_seconds: int) -> DataFrame:
    """Add ``session_no``, the number of the session within its id that each slice belongs to."""
    in_order = Window.partitionBy("session_id").orderBy("slice")
    previous = F.lag("last_t").over(in_order)
    opens = (previous.isNull() | (F.col("first_t") - previous > gap_seconds * MICROS)).cast("int")
    up_to_here = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slices.withColumn("_opens", opens).withColumn("session_no", F.sum("_opens").over(up_to_here)).drop("_opens")


def slice_totals(records: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, slice_seconds: int = SESSION_GAP_SECONDS,
                 time_col: str = "event_time") -> DataFrame:
    """Per session id and slice, what a session's row is made of; each record must occur once."""
    return session_slices(records, [
        F.count("*").alias("n"),
        F.count_if(F.col("event_type") == "PURCHASE").alias("purchases"),
        F.min(F.when(F.col("user_id").isNotNull(), F.struct("t", "user_id"))).alias("first_user"),
    ], gap_seconds, slice_seconds, time_col)


def sessions_of(slices: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions, with their number of purchases, from the totals of their slices."""
    return number_sessions(slices, gap_seconds).groupBy("session_id", "session_no").agg(
        F.min("first_user").getField("user_id").alias("user_id"),
        F.timestamp_micros(F.min("first_t")).alias("window_start"),
        F.timestamp_micros(F.max("last_t")).alias("window_end"),
        F.sum("n").alias("total_events"),
        (F.sum("purchases") > 0).alias("has_purchase"),
        F.sum("purchases").alias("purchase_count"),
    ).drop("session_no")


def session_records(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """The records that sessions count, one row per log position."""
    return distinct_records(events.where(F.col("session_id").isNotNull())
                            .select(*LOG_POSITION, "session_id", "user_id", "event_type", time_col))


def session_windows(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, chunk_seconds: int = 600,
                    time_col: str = "event_time") -> DataFrame:
    """Split each session id's events where the gap to the previous event exceeds ``gap``.

    A gap of exactly ``gap`` keeps events together. Bounds are the first and
    last event times; total_events counts records of every type; has_purchase
    flags any purchase; user_id is that of the earliest event with a user, the
    lowest at a tie. Slices of ``chunk_seconds`` are cut to the gap if longer.
    """
    slices = slice_totals(session_records(events, time_col), gap_seconds, chunk_seconds, time_col)
    return sessions_of(slices, gap_seconds).drop("purchase_count")


def session_step_funnel(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                        time_col: str = "event_time") -> DataFrame:
    """Per day, how many sessions reached a click, then an add-to-cart, then a purchase.

    A step follows the one before it when it is not earlier. So a session is
    carted if its last add-to-cart is not before its first click, and purchased
    if some add-to-cart lies between its first click and its last purchase.
    Copies of a record change none of these, so the rows need no deduplication.
    A session counts on the UTC date of its first event.
    """
    rows = events.where(F.col("session_id").isNotNull()).select("session_id", "event_type", time_col)

    def time_of(event_type: str) -> Column:
        return F.when(F.col("event_type") == event_type, F.col("t"))

    slices = number_sessions(session_slices(rows, [
        F.min(time_of("CLICK")).alias("click"), F.max(time_of("ADD_TO_CART")).alias("cart"),
        F.max(time_of("PURCHASE")).alias("purchase"),
    ], gap_seconds, gap_seconds, time_col), gap_seconds)
    whole = Window.partitionBy("session_id", "session_no")
    t = F.unix_micros(time_col)
    carts = rows.where(F.col("event_type") == "ADD_TO_CART").select(
        "session_id", _slice_of(t, gap_seconds, gap_seconds).alias("slice"), t.alias("cart_t")).distinct()
    spans = slices.select("session_id", "slice", "session_no", F.min("click").over(whole).alias("click"),
                          F.max("purchase").over(whole).alias("purchase"))
    bought = (carts.join(spans, ["session_id", "slice"])
              .where(F.col("cart_t").between(F.col("click"), F.col("purchase")))
              .select("session_id", "session_no").distinct().withColumn("bought", F.lit(True)))
    reached = slices.groupBy("session_id", "session_no").agg(
        F.min("first_t").alias("first_t"), F.min("click").alias("click"), F.max("cart").alias("cart"))
    return reached.join(bought, ["session_id", "session_no"], "left").groupBy(
        utc_date(F.timestamp_micros("first_t")).alias("session_date")
    ).agg(
        F.count("*").alias("sessions"),
        F.count("click").alias("clicked"),
        F.count_if(F.col("cart") >= F.col("click")).alias("carted"),
        F.count("bought").alias("purchased"),
    )
