"""Operational dashboard queries over events, dead letters and the write log.

Rates are exact counts per second of fixed, epoch-aligned windows. Every
query is a grouped aggregate with map-side partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.functions.timecols import floor_time, ts_lit
from clickpulse.operators.records import LOG_POSITION, distinct_records
from clickpulse.schemas import FUNNEL_STEPS


def events_per_second(events: DataFrame, dead_letters: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Published and failed events per one-minute window, timed by record time."""
    published = distinct_records(events.select(*LOG_POSITION, "record_time")).select(
        "record_time", F.lit("published").alias("status"))
    failed = dead_letters.select("record_time", F.lit("failed").alias("status"))
    return (
        published.unionByName(failed)
        .groupBy(floor_time("record_time", window_seconds).alias("window_start"), "status")
        .agg(F.count("*").alias("events"))
        .withColumn("events_per_second", F.col("events") / F.lit(float(window_seconds)))
    )


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and share of records per event type; null is its own group.

    The share divides by a total taken over the grouped rows, one per type.
    """
    counts = distinct_records(events.select(*LOG_POSITION, "event_type")).groupBy("event_type").agg(
        F.count("*").alias("event_count"))
    return counts.withColumn("share", F.col("event_count") / F.sum("event_count").over(Window.partitionBy()))


def conversion_funnel(events: DataFrame, start: str | dt.datetime | None = None,
                      end: str | dt.datetime | None = None) -> DataFrame:
    """Totals of clicks, add-to-carts, purchases and exits; always four rows.

    One global aggregate of four conditional counts, unpivoted to steps.
    Optional bounds select event_time in [start, end).
    """
    rows = events.where(F.col("event_type").isin(*FUNNEL_STEPS))
    if start is not None:
        rows = rows.where(F.col("event_time") >= ts_lit(start))
    if end is not None:
        rows = rows.where(F.col("event_time") < ts_lit(end))
    records = distinct_records(rows.select(*LOG_POSITION, "event_type"))
    totals = records.agg(*[F.count_if(F.col("event_type") == t).alias(t) for t in FUNNEL_STEPS])
    steps = F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(t).alias("event_type"), F.col(t).alias("event_count"))
        for i, t in enumerate(FUNNEL_STEPS)
    ])
    return totals.select(F.inline(steps))


def _writes_of_kind(write_log: DataFrame, kind: str, out: str) -> DataFrame:
    return write_log.where(F.col("kind") == F.lit(kind)).agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias(out))


def windows_processed(write_log: DataFrame) -> DataFrame:
    """Total product-metric writes; counts updates, not distinct windows."""
    return _writes_of_kind(write_log, "product", "windows_processed")


def sessions_processed(write_log: DataFrame) -> DataFrame:
    """Total session-metric writes."""
    return _writes_of_kind(write_log, "session", "sessions_processed")


def window_rate_by_type(write_log: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Attempted product-metric writes per second per window type and minute."""
    return (
        write_log.where(F.col("kind") == "product")
        .groupBy(floor_time("written_at", window_seconds).alias("window_start"), "window_type")
        .agg(F.sum("row_count").alias("rows_written"))
        .withColumn("writes_per_second", F.col("rows_written") / F.lit(float(window_seconds)))
    )


def write_duration_quantiles(write_log: DataFrame, window_seconds: int = 120) -> DataFrame:
    """Exact p50 and p99 of write time per window type and two-minute window.

    Linear interpolation at position q * (n - 1), as ``percentile`` computes it.
    """
    return (
        write_log.groupBy(floor_time("written_at", window_seconds).alias("window_start"), "window_type")
        .agg(F.count("*").alias("writes"), F.percentile("duration_s", [0.5, 0.99]).alias("_q"))
        .select("window_start", "window_type", "writes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def write_duration_quantiles_approx(write_log: DataFrame, window_seconds: int = 120, accuracy: int = 10000) -> DataFrame:
    """Approximate p50 and p99 from mergeable quantile sketches, for large logs.

    Each value is an observed duration whose rank is within n / accuracy of the target.
    """
    return (
        write_log.groupBy(floor_time("written_at", window_seconds).alias("window_start"), "window_type")
        .agg(F.count("*").alias("writes"), F.percentile_approx("duration_s", [0.5, 0.99], accuracy).alias("_q"))
        .select("window_start", "window_type", "writes", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))
    )


def duration_sketches(write_log: DataFrame, k: int = 400) -> DataFrame:
    """One quantile sketch of write times per window type and minute, to be stored and merged later.

    With ``k`` of 400 the rank of a quantile is off by less than 1% with 99% confidence.
    """
    return write_log.groupBy(floor_time("written_at", 60).alias("minute"), "window_type").agg(
        F.kll_sketch_agg_double("duration_s", k).alias("durations"))


def duration_quantiles(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Writes, p50 and p99 of write time per window type over the minutes in [start, end), from stored sketches."""
    merged = sketches.where((F.col("minute") >= ts_lit(start)) & (F.col("minute") < ts_lit(end))).groupBy("window_type").agg(
        F.kll_merge_agg_double("durations").alias("durations"))
    quantile = {name: F.kll_sketch_get_quantile_double("durations", F.lit(q)) for name, q in [("p50", 0.5), ("p99", 0.99)]}
    return merged.select("window_type", F.kll_sketch_get_n_double("durations").alias("writes"),
                         *[column.alias(name) for name, column in quantile.items()])


def serving_failure_rate(write_log: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Failed latest-value writes per second, per minute."""
    return (
        write_log.where(F.col("serving_ok") == F.lit(False))
        .groupBy(floor_time("written_at", window_seconds).alias("window_start"))
        .agg(F.sum("row_count").alias("failed_rows"))
        .withColumn("failures_per_second", F.col("failed_rows") / F.lit(float(window_seconds)))
    )
