"""Recovery jobs: send dead letters back to the log, and rebuild all results from the raw topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.functions.timecols import truncate_millis, utc_date
from clickpulse.operators import presence, product_windows, sessions
from clickpulse.operators.recovery import redrive_outcomes
from clickpulse.plans.ingest import write_decoded
from clickpulse.plans.jobs import write_metric_batch
from clickpulse.schemas import SLIDING_LABEL, TUMBLING_5M
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sinks.tables import append_new, overwrite_partitions
from clickpulse.sources import event_log
from clickpulse.sources.tables import read_table


def redrive_dead_letters(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """What became of each dead letter, after sending back those whose event the log lacks.

    With the same ``run_id`` a rerun publishes nothing twice.
    """
    root = job_dir(spark, "redrive", run_id)
    write_redrive(spark, read_table(spark, base_dir, "dead_letter_log"), read_table(spark, base_dir, "event_log"), root)
    return spark.read.schema("log_offset long, event_id string, outcome string, publish_key string").parquet(f"{root}/outcomes")


def write_redrive(spark: SparkSession, letters: DataFrame, log: DataFrame, root: str) -> None:
    """Republish dead letters unchanged under their key, and quarantine those that cannot be read.

    An event id that was republished before is not sent again, whichever letter carries it.
    """
    settled = redrive_outcomes(letters, log).withColumn("dead_date", utc_date("record_time")).persist()
    try:
        published = settled.where(F.col("outcome") == "republished").select(
            "event_id", F.col("publish_key").alias("record_key"), "payload")
        append_new(spark, published, f"{root}/event_log", ["event_id"], [])
        unreadable = settled.where(F.col("outcome") == "unreadable").select("log_offset", "event_id", "record_time", "payload", "dead_date")
        append_new(spark, unreadable, f"{root}/quarantine", ["log_offset"], ["dead_date"])
        append_new(spark, settled.drop("record_time", "payload"), f"{root}/outcomes", ["log_offset"], ["dead_date"])
    finally:
        settled.unpersist()


def rebuild_from_event_topic(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Product windows, sessions and activity periods, rebuilt from the raw event topic in one run.

    Records that do not decode go to dead letters. The rest fill product and
    session history, the latest-value views and a table of activity periods. A
    rerun with the same ``run_id`` over the same topic leaves every stored value
    as it is; after the topic has grown, rebuild under a new one.
    """
    root = job_dir(spark, "rebuild", run_id)
    log = read_table(spark, base_dir, "event_log")
    write_decoded(spark, log, f"{root}/events", f"{root}/dead_letters")
    decoded = spark.read.schema(event_log.decode_event_log(log).drop("payload", "corrupt").schema).parquet(f"{root}/events")
    events = decoded.withColumn("event_time", truncate_millis(F.coalesce("event_time", "record_time")))

    store, periods = MetricStore(f"{root}/store"), presence.activity_periods(events)
    write_metric_batch(spark, store, product_windows.all_windows(events), sessions.session_windows(events), batch_id=0)
    overwrite_partitions(periods.withColumn("start_date", utc_date("window_start")), f"{root}/presence", ["start_date"])
    branch = F.when(F.col("window_type") == TUMBLING_5M, "tumbling").when(F.col("window_type") == SLIDING_LABEL, "sliding")
    products = store.read_products(spark).select(
        branch.alias("branch"), F.col("product_id").cast("string").alias("record_key"), "window_start", "window_end",
        (F.col("click_count") + F.col("cart_count") + F.col("purchase_count")).alias("event_count"), "purchase_count")
    # The session table keeps one row per session id, so the single sessions come from the events.
    visits = sessions.sessions_of(sessions.slice_totals(sessions.session_records(events))).select(
        F.lit("session").alias("branch"), F.col("session_id").alias("record_key"), "window_start", "window_end",
        F.col("total_events").alias("event_count"), "purchase_count")
    active = spark.read.schema(periods.schema).parquet(f"{root}/presence").select(
        F.lit("presence").alias("branch"), F.col("user_id").cast("string").alias("record_key"), "window_start", "window_end",
        "event_count", "purchase_count")
    return products.unionByName(visits).unionByName(active)
