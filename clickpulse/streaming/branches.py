"""The continuous branches: windowed product metrics, sessions, ingest and running updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from clickpulse.functions.metrics import conversion_rate
from clickpulse.functions.timecols import floor_div
from clickpulse.operators import presence, product_windows, sessions
from clickpulse.operators.records import LOG_POSITION, is_product_event
from clickpulse.plans.ingest import write_decoded
from clickpulse.plans.jobs import write_metric_batch
from clickpulse.schemas import GRACE_SECONDS, SESSION_GAP_SECONDS, WINDOW_SECONDS
from clickpulse.sinks import records as sink
from clickpulse.sinks.store import MetricStore
from clickpulse.sinks.tables import latest_rows, overwrite_partitions, path_exists, read_batches, touched_partitions, write_batch
from clickpulse.sources import requests as req
from clickpulse.streaming.stateful import DEDUP_OUTPUT, DEDUP_STATE, first_reads

HOUR_MS = 3_600_000


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "1 second")


def _start_for_new_rows(spark: SparkSession, writer) -> StreamingQuery:
    """Start a stream whose batches all hold new rows.

    Spark otherwise adds a batch without rows, only to remove expired state. Here
    the next rows do that. It suits streams that write nothing when state expires.
    """
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return writer.start()
    finally:
        spark.conf.set(setting, before)


def windowed_product_counts(events: DataFrame, window: str, slide: str | None = None,
                            grace_seconds: int = GRACE_SECONDS, time_col: str = "event_time") -> DataFrame:
    """Running per-product counters per event-time window of a stream.

    Copies of one log record are dropped with state keyed by the record and
    its window, so state expires with the window; a row is late, and dropped,
    once its window's end plus the grace period is behind the latest event time.
    """
    pe = (
        events.where(is_product_event())
        .select(*LOG_POSITION, "product_id", "event_type", time_col)
        .withWatermark(time_col, f"{grace_seconds} seconds")
    )
    win = F.window(time_col, window, slide) if slide else F.window(time_col, window)
    keyed = pe.select(*LOG_POSITION, "product_id", "event_type", win.alias("window"))
    deduped = keyed.dropDuplicates([*LOG_POSITION, "window"])
    t = F.col("event_type")
    return deduped.groupBy("product_id", "window").agg(
        F.count_if(t == "CLICK").alias("click_count"),
        F.count_if(t == "ADD_TO_CART").alias("cart_count"),
        F.count_if(t == "PURCHASE").alias("purchase_count"),
    )


def product_metric_stream(events: DataFrame, window_type: str, window: str, slide: str | None = None,
                          grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Metric rows of a windowed branch, in update mode: one row per changed window."""
    counts = windowed_product_counts(events, window, slide, grace_seconds)
    return counts.select(
        "product_id", F.lit(window_type).alias("window_type"),
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "click_count", "cart_count", "purchase_count", F.lit(0).cast("long").alias("exit_count"),
        conversion_rate("purchase_count", "click_count").alias("conversion_rate"),
        F.current_timestamp().alias("computed_at"),
    )


def start_product_branch(spark: SparkSession, events: DataFrame, store: MetricStore, window_type: str, window: str,
                         slide: str | None, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Run a windowed branch: each micro-batch of changed windows updates views, history and the log."""
    rows = product_metric_stream(events, window_type, window, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_metric_batch(spark, store, batch, None, batch_id, window_type)

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def session_stream(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                   grace_seconds: int = GRACE_SECONDS) -> DataFrame:
    """Closed sessions per session id, with bounds at the first and last event.

    A session stays open for the gap plus the grace period after its last event.
    The watermark lags by both, so a row of an open session is never late.
    """
    rows = (
        events.where(F.col("session_id").isNotNull())
        .select(*LOG_POSITION, "session_id", "user_id", "event_type", "event_time")
        .withWatermark("event_time", f"{gap_seconds + grace_seconds} seconds")
        .dropDuplicates([*LOG_POSITION, "event_time"])
    )
    return rows.groupBy("session_id", F.session_window("event_time", f"{gap_seconds} seconds")).agg(
        F.min_by("user_id", F.when(F.col("user_id").isNotNull(), F.col("event_time"))).alias("user_id"),
        F.min("event_time").alias("window_start"),
        F.max("event_time").alias("window_end"),
        F.count("*").alias("total_events"),
        F.bool_or(F.col("event_type").eqNullSafe("PURCHASE")).alias("has_purchase"),
    ).drop("session_window")


def start_session_branch(spark: SparkSession, events: DataFrame, store: MetricStore, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Run the session branch: closed sessions are merged into the session table."""
    rows = session_stream(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_metric_batch(spark, store, None, batch, batch_id, "SESSION")

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


# What each micro-batch adds to each session id and time slice.
LIVE_SLICES = ("session_id string, slice bigint, first_t bigint, last_t bigint, n bigint, purchases bigint, "
               "first_user struct<t:bigint,user_id:bigint>")


def live_sessions(spark: SparkSession, path: str) -> DataFrame:
    """All sessions as known so far, open ones included.

    Sessions are cut from the stored slices when they are read, so two sessions
    that a later event joins appear as one, and nothing has to be removed. A
    filter on ``session_id`` reaches the scan.
    """
    added = read_batches(spark, path, LIVE_SLICES)
    slices = added.groupBy("session_id", "slice").agg(
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"), F.sum("n").alias("n"),
        F.sum("purchases").alias("purchases"), F.min("first_user").alias("first_user"))
    return sessions.sessions_of(slices).drop("purchase_count")


def start_session_updates(spark: SparkSession, events: DataFrame, table_path: str, checkpoint: str,
                          gap_seconds: int = SESSION_GAP_SECONDS, grace_seconds: int = GRACE_SECONDS,
                          available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the live session table current: every micro-batch adds its events to sessions that are still open.

    The stream's only state is the log positions read within gap plus grace, which
    drop repeated records. A row is late once it is further behind than that; the extra
    second keeps rows that lie exactly on the limit. A batch stores its own
    totals under its number, so a batch that runs again replaces them with themselves.
    """
    rows = (
        events.where(F.col("session_id").isNotNull())
        .select(*LOG_POSITION, "session_id", "user_id", "event_type", "event_time")
        .withWatermark("event_time", f"{gap_seconds + grace_seconds + 1} seconds")
        .dropDuplicates([*LOG_POSITION, "event_time"])
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(sessions.slice_totals(batch, gap_seconds, gap_seconds), table_path, batch_id)

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start_for_new_rows(spark, _trigger(writer, available_now, processing_time))


def start_update_log(spark: SparkSession, events: DataFrame, out_path: str, checkpoint: str, window_type: str,
                     window: str, slide: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Record every running update a windowed branch emits, tagged with its micro-batch."""
    rows = product_metric_stream(events, window_type, window, slide)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), out_path, ["batch_id"])

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def start_ingest(spark: SparkSession, requests: DataFrame, out_root: str, checkpoint: str, as_of: str,
                 available_now: bool = True) -> StreamingQuery:
    """Continuous ingest: publish accepted events, dead-letter rejects, store receipts.

    Each output is partitioned by micro-batch id and replaced as a whole, and
    ids derive from the request, so a restarted or repeated batch rewrites the
    same rows and writes nothing twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.transform(req.checked_requests).persist()
        try:
            events = req.enrich_events(checked, as_of)
            published = events.select(
                "request_id", sink.record_key(F.col("user_id"), F.col("session_id")).alias("record_key"),
                sink.event_json(events).alias("value"))
            tag = F.lit(batch_id).alias("batch_id")
            overwrite_partitions(published.select("*", tag), f"{out_root}/event_log", ["batch_id"])
            dead = checked.where(F.col("status") == "REJECTED").select(
                F.lit("ingest").alias("source"), F.col("request_id").cast("string").alias("dead_key"),
                F.col("body").alias("payload"), "reason", F.col("received_at").alias("dead_at"), tag)
            overwrite_partitions(dead, f"{out_root}/dead_letters", ["batch_id"])
            overwrite_partitions(req.receipts(checked).select("*", tag), f"{out_root}/receipts", ["batch_id"])
        finally:
            checked.unpersist()

    writer = requests.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


MOMENTS = "product_id bigint, t bigint, c bigint, a bigint, p bigint, hour bigint"


def changed_sliding_windows(spark: SparkSession, added: DataFrame, counts_path: str, window_type: str,
                            size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The sliding windows that the rows ``added`` can have changed, from all counts stored so far.

    Time is cut into slots one millisecond longer than a window. A row changes
    windows that end in its own slot or the next one, and those hold rows of
    that slot and the one before. Only these slots of its product are read.
    """
    slot_ms = size_seconds * 1000 + 1
    slot = F.col("slot")
    ends = added.select("product_id", floor_div(F.col("t"), slot_ms).alias("slot"))
    ends = ends.union(ends.select("product_id", slot + 1)).distinct()
    needed = ends.union(ends.select("product_id", slot - 1)).distinct()
    hours = needed.select(F.explode(F.sequence(floor_div(slot * slot_ms, HOUR_MS), floor_div((slot + 1) * slot_ms, HOUR_MS))).alias("hour"))
    stored = read_batches(spark, counts_path, MOMENTS).where(touched_partitions(hours, ["hour"]))
    rows = stored.withColumn("slot", floor_div(F.col("t"), slot_ms)).join(needed, ["product_id", "slot"], "left_semi")
    windows = product_windows.sliding_windows_of(rows, size_seconds, window_type=window_type)
    return windows.withColumn("slot", floor_div(F.unix_millis("window_end"), slot_ms)).join(
        ends, ["product_id", "slot"], "left_semi").drop("slot")


def start_sliding_branch(spark: SparkSession, events: DataFrame, store: MetricStore, window_type: str,
                         checkpoint: str, available_now: bool = True, processing_time: str | None = None,
                         grace_seconds: int = GRACE_SECONDS) -> StreamingQuery:
    """Run the sliding branch: each micro-batch stores its counts and writes the windows that they change.

    Counts are kept per product and millisecond in a table beside the store, by
    hour. The stream's only state drops repeated records, and a product with
    very many events is spread over all tasks.
    """
    rows = (
        events.where(is_product_event())
        .select(*LOG_POSITION, "product_id", "event_type", "event_time")
        .withWatermark("event_time", f"{grace_seconds} seconds")
        .dropDuplicates([*LOG_POSITION, "event_time"])
    )
    counts_path = f"{store.root}/sliding_counts/{window_type}"

    def write(batch: DataFrame, batch_id: int) -> None:
        added = product_windows.moments(batch).groupBy("product_id", "t").agg(*[F.sum(c).alias(c) for c in "cap"]).persist()
        try:
            # Without earlier counts, the windows come from the added rows alone.
            earlier = path_exists(spark, counts_path)
            by_hour = added.withColumn("hour", floor_div(F.col("t"), HOUR_MS)).repartition("hour")  # one file an hour
            write_batch(by_hour, counts_path, batch_id, partition_cols=("hour",))
            changed = (changed_sliding_windows(spark, added, counts_path, window_type) if earlier
                       else product_windows.sliding_windows_of(added, window_type=window_type))
            write_metric_batch(spark, store, changed, None, batch_id, window_type)
        finally:
            added.unpersist()

    writer = rows.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _start_for_new_rows(spark, _trigger(writer, available_now, processing_time))


def first_read_events(events: DataFrame, delay_seconds: int = 600, keep_late_first_reads: bool = True,
                      buckets: int = 1024) -> DataFrame:
    """Events with repeats of an event id dropped while the first read is within ``delay`` of the latest time.

    By default a first read is kept even when it arrives after the watermark,
    which needs keyed state in Python; ids are grouped into ``buckets`` hash
    buckets, so there is one call per touched bucket, not per id. With
    ``keep_late_first_reads=False`` Spark's own ``dropDuplicatesWithinWatermark``
    runs instead: JVM-side and with state bounded by the watermark, but it
    drops rows older than the watermark even when they are the first read of
    their id.
    """
    cols = ["event_id", "user_id", "session_id", "event_type", "product_id", "log_partition", "log_offset"]
    if not keep_late_first_reads:
        return (events.withWatermark("event_time", f"{delay_seconds} seconds")
                .dropDuplicatesWithinWatermark(["event_id"])
                .select("event_id", "user_id", "session_id", "event_type", "product_id", "event_time",
                        "log_partition", "log_offset"))
    rows = events.withWatermark("event_time", f"{delay_seconds} seconds").select(
        *cols, F.unix_micros("event_time").alias("t_us"), "event_time",
        F.pmod(F.xxhash64("event_id"), F.lit(buckets)).alias("_bucket"))
    kept = rows.groupBy("_bucket").applyInPandasWithState(
        first_reads(), DEDUP_OUTPUT, DEDUP_STATE, "append", GroupStateTimeout.NoTimeout)
    return kept.select("event_id", "user_id", "session_id", "event_type", "product_id",
                       F.timestamp_micros("t_us").alias("event_time"), "log_partition", "log_offset")


def start_first_reads(spark: SparkSession, events: DataFrame, out_path: str, checkpoint: str,
                      delay_seconds: int = 600, available_now: bool = True, buckets: int = 1024) -> StreamingQuery:
    """Write deduplicated events, one partition per micro-batch, replaced whole on a repeat."""
    kept = first_read_events(events, delay_seconds, buckets=buckets)

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id)), out_path, ["batch_id"])

    writer = kept.writeStream.outputMode("append").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


PRESENCE_MINUTES = "user_id bigint, minute bigint, first_t bigint, last_t bigint"


def user_presence(spark: SparkSession, path: str, as_of_us: int, ttl_seconds: int = 1800) -> DataFrame:
    """Each user's last activity, activations and activity at ``as_of``, any whole minute."""
    return presence.presence_at(read_batches(spark, path, PRESENCE_MINUTES), as_of_us, ttl_seconds)


def start_presence(spark: SparkSession, events: DataFrame, table_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep a presence table current from the event stream.

    A micro-batch stores the bounds of each user's activity per minute. Bounds
    merge in any order and however often they come, so the stream keeps no
    state, and no row is dropped as late. Who is active is decided when the table is read.
    """
    rows = events.where(F.col("user_id").isNotNull()).select("user_id", "event_time")

    def write(batch: DataFrame, batch_id: int) -> None:
        t = F.unix_micros("event_time")
        write_batch(batch.groupBy("user_id", presence.minute_of().alias("minute")).agg(
            F.min(t).alias("first_t"), F.max(t).alias("last_t")), table_path, batch_id)

    writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def store_event_log(log: DataFrame, out_path: str, checkpoint: str) -> None:
    """Copy a stream of log records to a table, one partition for each micro-batch, until all present records are read."""
    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_partitions(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), out_path, ["batch_id"])

    query = log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def start_decode(spark: SparkSession, log: DataFrame, events_path: str, dead_letter_path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Decode the raw topic continuously: typed events to a table, corrupt records to dead letters."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_decoded(spark, batch, events_path, dead_letter_path)

    writer = log.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()


def active_users_series_stream(events: DataFrame, window_seconds: int = 1800, step_seconds: int = 300,
                               grace_seconds: int = GRACE_SECONDS, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct users per window [start, start + 30 min), a window every 5 minutes, on a stream.

    HyperLogLog sketches are the state, one per window, evicted once the
    window end plus grace is behind the watermark.
    """
    users = (events.where(F.col("user_id").isNotNull()).select("user_id", "event_time")
             .withWatermark("event_time", f"{grace_seconds} seconds"))
    win = F.window("event_time", f"{window_seconds} seconds", f"{step_seconds} seconds")
    return users.groupBy(win.alias("window")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k)).cast("double").alias("approx_active_users")
    ).select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "approx_active_users")


def active_users_series(spark: SparkSession, path: str) -> DataFrame:
    """The stored approximate number of active users per window."""
    rows = read_batches(spark, path, "window_start timestamp, window_end timestamp, approx_active_users double")
    return latest_rows(rows, ["window_start"], ["batch_id"]).select("window_start", "window_end", "approx_active_users")


def start_active_users_series(spark: SparkSession, events: DataFrame, out_path: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Keep the approximate active-user series current; each update replaces its window's row."""
    rows = active_users_series_stream(events)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_path, batch_id)

    writer = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, None).start()
