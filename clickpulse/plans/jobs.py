"""Write jobs: metric batches into the store, and the day-by-day history backfill."""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from clickpulse.functions.timecols import ts_lit, utc_date
from clickpulse.operators import product_windows, sessions
from clickpulse.operators.records import LOG_POSITION, product_events
from clickpulse.schemas import HOPPING_5M_1M, SLIDING_LABEL, TUMBLING_5M
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sinks.tables import path_exists, retry
from clickpulse.sources.tables import read_table

ViewWriter = Callable[[DataFrame], None]
WINDOW_TYPES = [TUMBLING_5M, SLIDING_LABEL, HOPPING_5M_1M]
PRODUCT_VIEWS = ("latest_product_metrics", "leaderboard", "window_click_snapshot")


def write_metric_batch(spark: SparkSession, store: MetricStore, product_rows: DataFrame | None,
                       session_rows: DataFrame | None, batch_id: int, stream: str | None = None,
                       product_view_writer: ViewWriter | None = None,
                       session_view_writer: ViewWriter | None = None) -> DataFrame:
    """Write one batch of metric rows: latest-value views first, then history, then the log.

    The rows are merged into history; those of a ``stream`` are stored as its
    micro-batch ``batch_id``. Each write, that of each view too, is tried up to
    three times. A view that still fails is recorded as serving_ok = false and
    the batch goes on; a history failure fails the job. ``product_view_writer``
    and ``session_view_writer`` write to a serving store other than this one.
    Returns the write-log rows: one per (kind, window type) holding rows. The
    rows are counted while they are written.
    """
    writer = stream or "batch"

    def into_view(name: str) -> ViewWriter:
        return lambda rows: store.update_view(name, rows, batch_id, writer)

    def write_products(rows: DataFrame) -> None:
        store.add_products(rows, batch_id, stream) if stream else store.merge_products(spark, rows)

    def write_sessions(rows: DataFrame) -> None:
        store.add_sessions(rows, batch_id, stream) if stream else store.merge_sessions(spark, rows)

    log_rows: list[tuple] = []
    for kind, rows, views, write in [
        ("product", product_rows, [product_view_writer] if product_view_writer else [into_view(v) for v in PRODUCT_VIEWS], write_products),
        ("session", session_rows, [session_view_writer or into_view("latest_session_metrics")], write_sessions),
    ]:
        if rows is None:
            continue
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            serving_ok = all([_try_view(view, rows) for view in views])
            started, written_at = time.perf_counter(), dt.datetime.now(dt.timezone.utc)
            counts = retry(lambda: _counted(rows, write, WINDOW_TYPES if kind == "product" else [None]))
            seconds = time.perf_counter() - started
            log_rows += [(written_at, kind, window_type, n, seconds, serving_ok) for window_type, n in counts.items() if n]
        finally:
            rows.unpersist()
    return store.append_write_log(spark, log_rows, batch_id, writer)


def _counted(rows: DataFrame, write: Callable[[DataFrame], None], window_types: list[str | None]) -> dict[str | None, int]:
    """Write rows; how many of each window type there were, as observed on the way (None: all rows)."""
    seen = Observation()
    counts = [F.count_if(F.lit(True) if t is None else F.col("window_type") == t).alias(str(t)) for t in window_types]
    write(rows.observe(seen, *counts))
    return {t: seen.get[str(t)] for t in window_types}


def _try_view(write: ViewWriter, rows: DataFrame) -> bool:
    try:
        retry(lambda: write(rows))
        return True
    except Exception:
        return False


def write_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The write-log rows of one batch that writes all product and session metrics into the store.

    The batch holds every tumbling, sliding and session row of the event table,
    written into a store seeded from the stored history.
    """
    store = MetricStore(job_dir(spark, "write_metrics"))
    store.seed(spark, read_table(spark, base_dir, "product_window_metrics"), read_table(spark, base_dir, "session_metrics"))
    events = read_table(spark, base_dir, "user_events")
    products = product_windows.tumbling_windows(events).unionByName(product_windows.sliding_windows(events))
    return write_metric_batch(spark, store, products, sessions.session_windows(events), batch_id=0)


# Backfill.

def event_moments(events: DataFrame) -> DataFrame:
    """Clicks, carts and purchases per product and millisecond (t), each log record counted once."""
    rows = product_events(events, columns=(*LOG_POSITION, "product_id", "event_type", "event_time"))
    return product_windows.moments(rows).groupBy("product_id", "t").agg(*[F.sum(c).alias(c) for c in "cap"])


def day_windows(events: DataFrame, day: dt.date, size_seconds: int = 300) -> DataFrame:
    """Tumbling and sliding product rows whose window starts on one UTC day."""
    return day_windows_of(event_moments(events), day, size_seconds)


def day_windows_of(counts: DataFrame, day: dt.date, size_seconds: int = 300) -> DataFrame:
    """The rows of ``day_windows`` from the counts of ``event_moments``.

    Only the counts that can fall in those windows are read: the day itself,
    plus one window length and a millisecond on either side, so windows that
    straddle midnight are computed once, with all their events.
    """
    start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    first, last = (int(at.timestamp()) * 1000 for at in (start, end))
    reach = size_seconds * 1000 + 1
    near = counts.where((F.col("t") >= first - reach) & (F.col("t") < last + reach))
    rows = product_windows.tumbling_windows_of(near, size_seconds).unionByName(
        product_windows.sliding_windows_of(near, size_seconds))
    return rows.where((F.col("window_start") >= ts_lit(start)) & (F.col("window_start") < ts_lit(end)))


def _finished_days(spark: SparkSession, manifest: str) -> set[dt.date]:
    if not path_exists(spark, manifest):
        return set()
    return {r.day for r in spark.read.parquet(manifest).collect()}


def _by_day(spark: SparkSession, events: DataFrame, path: str) -> DataFrame:
    """The counts of ``event_moments``, stored by UTC day."""
    counts = event_moments(events).withColumn("event_date", utc_date(F.timestamp_millis("t")))
    # Rebalancing gives each day few files and splits the large ones. In order of
    # time, the days next to it read little more than their own counts.
    (counts.hint("rebalance", "event_date").sortWithinPartitions("event_date", "t")
     .write.partitionBy("event_date").parquet(path))
    return spark.read.schema(counts.schema).parquet(path)


def backfill_history(spark: SparkSession, events: DataFrame, store: MetricStore,
                     days: list[dt.date] | None = None) -> None:
    """Recompute product history from archived events one UTC day at a time.

    The events that count are first counted and stored by day, so that each day reads its own and
    its neighbours' edges only. Each day's windows are written into history, and the day is then recorded in a manifest under the store;
    a restarted backfill skips recorded days. Rerunning a day changes nothing,
    since merged values are absolute.
    """
    manifest = f"{store.root}/_backfill_days"
    counts = _by_day(spark, events, f"{store.root}/backfill_events/{uuid.uuid4().hex}")
    if days is None:
        days = [r.day for r in counts.select(F.col("event_date").alias("day")).distinct().orderBy("day").collect()]
        # A sliding window may start up to one window length before its first event.
        days = sorted(set(days) | {d - dt.timedelta(days=1) for d in days})
    done = _finished_days(spark, manifest)
    for day in days:
        if day in done:
            continue
        near = F.col("event_date").between(day - dt.timedelta(days=1), day + dt.timedelta(days=1))
        store.merge_products(spark, day_windows_of(counts.where(near), day))
        spark.createDataFrame([(day,)], "day date").write.mode("append").parquet(manifest)


def backfill_product_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product history after a day-by-day backfill from the event table."""
    store = MetricStore(job_dir(spark, "backfill_product_history"))
    store.seed(spark, read_table(spark, base_dir, "product_window_metrics"))
    backfill_history(spark, read_table(spark, base_dir, "user_events"), store)
    return store.read_products(spark)
