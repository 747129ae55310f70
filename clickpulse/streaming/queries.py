"""Streaming queries over a folder of tables: run to the end of the input, return the result.

Each query runs its stream with an available-now trigger, which processes
everything present and stops, and keeps its checkpoint and outputs in a job
folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from clickpulse.functions.timecols import as_timestamp
from clickpulse.schemas import EVENT_LOG, HOPPING_5M_1M, SLIDING_LABEL, TUMBLING_5M
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sources.ordered_log import MAX_RECORDS, read_ordered_log
from clickpulse.sources.tables import read_table, table_path
from clickpulse.streaming import branches
from clickpulse.streaming.sources import read_stream

# Reference instant that fills a missing event time when none is given.
INGEST_AS_OF = "2024-03-06T00:00:00Z"
# Reference instant for the presence flag when none is given.
PRESENCE_AS_OF = "2024-03-05T12:00:00Z"
METRIC_COLUMNS = ["product_id", "window_type", "window_start", "window_end", "click_count", "cart_count",
                  "purchase_count", "exit_count", "conversion_rate"]


def _history_of(spark: SparkSession, store: MetricStore, window_type: str) -> DataFrame:
    return store.read_products(spark).where(F.col("window_type") == window_type).select(
        *METRIC_COLUMNS, F.col("created_at").alias("computed_at"))


def _run_product_branch(spark: SparkSession, base_dir: str, job: str, window_type: str, window: str,
                        slide: str | None, run_id: str | None) -> tuple[MetricStore, str]:
    root = job_dir(spark, job, run_id)
    store = MetricStore(f"{root}/store")
    store.seed(spark)
    events = read_stream(spark, base_dir, "user_events")
    query = branches.start_product_branch(spark, events, store, window_type, window, slide, f"{root}/checkpoint")
    query.awaitTermination()
    return store, root


def stream_tumbling_product_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Product history kept current by the tumbling stream over the event log."""
    store, _ = _run_product_branch(spark, base_dir, "stream_tumbling", TUMBLING_5M, "5 minutes", None, run_id)
    return _history_of(spark, store, TUMBLING_5M)


def stream_hopping_product_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Product history kept current by the hopping stream (five minutes, every minute)."""
    store, _ = _run_product_branch(spark, base_dir, "stream_hopping", HOPPING_5M_1M, "5 minutes", "1 minute", run_id)
    return _history_of(spark, store, HOPPING_5M_1M)


def stream_session_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The stored session table after the session stream merged its closed sessions."""
    root = job_dir(spark, "stream_sessions", run_id)
    store = MetricStore(f"{root}/store")
    store.seed(spark, sessions=read_table(spark, base_dir, "session_metrics"))
    events = read_stream(spark, base_dir, "user_events")
    branches.start_session_branch(spark, events, store, f"{root}/checkpoint").awaitTermination()
    return store.read_sessions(spark)


def stream_session_updates(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The live session table: running totals of every session, open ones included."""
    root = job_dir(spark, "stream_session_updates", run_id)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_session_updates(spark, events, f"{root}/live_sessions", f"{root}/checkpoint").awaitTermination()
    return branches.live_sessions(spark, f"{root}/live_sessions")


def metric_update_stream(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Every running update of the tumbling branch, with the micro-batch that emitted it."""
    root = job_dir(spark, "metric_updates", run_id)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_update_log(spark, events, f"{root}/updates", f"{root}/checkpoint", TUMBLING_5M,
                              "5 minutes").awaitTermination()
    return spark.read.parquet(f"{root}/updates")


def stream_event_log(spark: SparkSession, base_dir: str, run_id: str | None = None,
                     max_records: int = MAX_RECORDS) -> DataFrame:
    """The raw event topic as a stream delivers it, with the micro-batch of each record.

    Records come in offset order within each partition, at most ``max_records`` in
    a batch; the first batches are smaller. With the same ``run_id`` a later run goes on where this one stopped.
    """
    root = job_dir(spark, "stream_event_log", run_id)
    log = read_ordered_log(spark, table_path(base_dir, "event_log"), EVENT_LOG, f"{root}/checkpoint", max_records)
    branches.store_event_log(log, f"{root}/records", f"{root}/checkpoint")
    schema = StructType([*EVENT_LOG.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(f"{root}/records")


def stream_ingest_events(spark: SparkSession, base_dir: str, run_id: str | None = None,
                         as_of: str = INGEST_AS_OF) -> DataFrame:
    """Receipts of the continuous ingest over the request table."""
    root = job_dir(spark, "stream_ingest", run_id)
    requests = read_stream(spark, base_dir, "ingest_requests")
    branches.start_ingest(spark, requests, f"{root}/out", f"{root}/checkpoint", as_of).awaitTermination()
    return spark.read.parquet(f"{root}/out/receipts").select("request_id", "status", "event_id", "reason")


def _micros(instant: str) -> int:
    at = as_timestamp(instant)
    return int(at.timestamp()) * 1_000_000 + at.microsecond


def run_stream_processor(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Run the tumbling, sliding, session, live-session and presence branches off one event log.

    The metric branches share the store seeded from stored history; presence
    and live sessions keep their own keyed tables beside it. Each branch has its own checkpoint, so
    a restart resumes every branch where it stopped.
    Returns the write log of the run.
    """
    root = job_dir(spark, "stream_processor", run_id)
    store = MetricStore(f"{root}/store")
    store.seed(spark, read_table(spark, base_dir, "product_window_metrics"), read_table(spark, base_dir, "session_metrics"))
    events = read_stream(spark, base_dir, "user_events")
    running = [
        branches.start_product_branch(spark, events, store, TUMBLING_5M, "5 minutes", None, f"{root}/checkpoints/tumbling"),
        branches.start_sliding_branch(spark, events, store, SLIDING_LABEL, f"{root}/checkpoints/sliding"),
        branches.start_session_branch(spark, events, store, f"{root}/checkpoints/sessions"),
        branches.start_session_updates(spark, events, f"{root}/live_sessions", f"{root}/checkpoints/live_sessions"),
        branches.start_presence(spark, events, f"{root}/presence", f"{root}/checkpoints/presence"),
    ]
    for query in running:
        query.awaitTermination()
    return store.read_write_log(spark)


def stream_sliding_product_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Product history kept current by the sliding stream (record-anchored windows, HOPPING_1M)."""
    root = job_dir(spark, "stream_sliding", run_id)
    store = MetricStore(f"{root}/store")
    store.seed(spark)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_sliding_branch(spark, events, store, SLIDING_LABEL, f"{root}/checkpoint").awaitTermination()
    return _history_of(spark, store, SLIDING_LABEL)


def stream_deduplicate_events(spark: SparkSession, base_dir: str, run_id: str | None = None,
                              delay_seconds: int = 600) -> DataFrame:
    """The event stream with redeliveries of an event id dropped while its first read is held."""
    root = job_dir(spark, "stream_dedup", run_id)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_first_reads(spark, events, f"{root}/events", f"{root}/checkpoint", delay_seconds).awaitTermination()
    return spark.read.parquet(f"{root}/events").drop("batch_id")


def stream_active_users(spark: SparkSession, base_dir: str, run_id: str | None = None,
                        as_of: str = PRESENCE_AS_OF, ttl_seconds: int = 1800) -> DataFrame:
    """The presence table the stream keeps: last activity, activations and activity at ``as_of``."""
    root = job_dir(spark, "stream_presence", run_id)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_presence(spark, events, f"{root}/presence", f"{root}/checkpoint").awaitTermination()
    return branches.user_presence(spark, f"{root}/presence", _micros(as_of), ttl_seconds)


def stream_active_users_series_approx(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The approximate active-user series kept by a stream over the event log."""
    root = job_dir(spark, "stream_active_series", run_id)
    events = read_stream(spark, base_dir, "user_events")
    branches.start_active_users_series(spark, events, f"{root}/series", f"{root}/checkpoint").awaitTermination()
    return branches.active_users_series(spark, f"{root}/series")
