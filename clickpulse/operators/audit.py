"""Audit of product events a tumbling stream would drop as late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.functions.timecols import add_seconds, floor_div, floor_time
from clickpulse.operators.merge import PRODUCT_KEY, PRODUCT_VALUES
from clickpulse.operators.records import LOG_POSITION, is_product_event, product_events
from clickpulse.schemas import GRACE_SECONDS, WINDOW_SECONDS


def late_events(events: DataFrame, size_seconds: int = WINDOW_SECONDS, grace_seconds: int = GRACE_SECONDS,
                offsets_per_chunk: int = 100_000) -> DataFrame:
    """Product events whose tumbling window had closed before they arrived.

    In arrival (offset) order within each log partition, a record's stream
    time is the greatest event time read so far; the record is late when that
    reaches its window end plus the grace period. The running maximum is taken
    in offset chunks, so one busy partition still spreads over many tasks; the
    maximum of all earlier chunks comes from one small row per chunk.
    """
    chunk = floor_div(F.col("log_offset"), offsets_per_chunk)
    pe = product_events(events, columns=("log_partition", "log_offset", "event_id", "product_id", "event_time"))
    so_far = Window.partitionBy("log_partition", "_chunk").orderBy("log_offset").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = pe.withColumn("_chunk", chunk).withColumn("_within", F.max(F.unix_micros("event_time")).over(so_far))
    # Copies of a record cannot change a maximum, so the chunk rows need no deduplication.
    chunks = events.where(is_product_event()).select(*LOG_POSITION, "event_time").groupBy(
        "log_partition", chunk.alias("_chunk")).agg(F.max(F.unix_micros("event_time")).alias("_latest"))
    earlier = Window.partitionBy("log_partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("log_partition", "_chunk", F.max("_latest").over(earlier).alias("_before"))
    with_stream = within.join(carry, ["log_partition", "_chunk"], "left").withColumn(
        "_stream", F.greatest("_within", "_before"))
    window_start = floor_time("event_time", size_seconds)
    closes = F.unix_micros(add_seconds(window_start, size_seconds + grace_seconds))
    return with_stream.where(F.col("_stream") >= closes).select(
        "log_partition", "log_offset", "event_id", "product_id", "event_time",
        window_start.alias("window_start"),
        F.timestamp_micros("_stream").alias("stream_time"),
    )




def reconcile_history(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """The product windows on which computed and stored metric rows disagree.

    A window is missing in the history, unexplained by the events, or different
    in a count or its rate; a stored null differs from every value.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*PRODUCT_KEY, F.struct(*PRODUCT_VALUES).alias(name))

    both = side(expected, "expected").join(side(stored, "stored"), PRODUCT_KEY, "full_outer")
    problem = (F.when(F.col("stored").isNull(), "missing").when(F.col("expected").isNull(), "unexplained")
               .when(~F.col("expected").eqNullSafe(F.col("stored")), "different"))
    return both.withColumn("problem", problem).where("problem is not null").select(
        *PRODUCT_KEY, "problem", F.col("expected.click_count").alias("expected_clicks"),
        F.col("stored.click_count").alias("stored_clicks"))
