"""Keyed JSON records for topics: events, metrics and dead letters.

Rendering is a projection with ``to_json``; writing goes to Kafka when a
broker is configured, else to a file sink per topic. Null fields are left out
of every record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from clickpulse.operators.records import LOG_POSITION, distinct_records

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_OPTIONS = {"timestampFormat": ISO_MICROS, "ignoreNullFields": "true"}


def record_key(user_id: Column, session_id: Column) -> Column:
    """The event log key: user id as decimal text, else the session id."""
    return F.coalesce(user_id.cast("string"), session_id)


def event_json(df: DataFrame) -> Column:
    """The camelCase JSON of an event row; metadata is embedded as an object."""
    return F.to_json(F.struct(
        F.col("event_id").alias("eventId"),
        F.col("user_id").alias("userId"),
        F.col("session_id").alias("sessionId"),
        F.col("event_type").alias("eventType"),
        F.col("product_id").alias("productId"),
        F.col("category_id").alias("categoryId"),
        F.col("price").alias("price"),
        F.try_parse_json(F.col("metadata")).alias("metadata"),
        F.col("event_time").alias("eventTime"),
        F.col("source_ip").alias("sourceIp"),
    ), JSON_OPTIONS)


def publish_events(events: DataFrame) -> DataFrame:
    """Events as keyed JSON records, one per log position."""
    cols = ["event_id", "user_id", "session_id", "event_type", "product_id", "category_id", "price", "metadata",
            "event_time", "source_ip"]
    records = distinct_records(events.select(*LOG_POSITION, *cols))
    return records.select(*LOG_POSITION, record_key(F.col("user_id"), F.col("session_id")).alias("record_key"),
                          event_json(records).alias("value"))


def product_metric_json() -> Column:
    return F.to_json(F.struct(
        F.col("product_id").alias("productId"), F.col("window_type").alias("windowType"),
        F.col("window_start").alias("windowStart"), F.col("window_end").alias("windowEnd"),
        F.col("click_count").alias("clickCount"), F.col("cart_count").alias("cartCount"),
        F.col("purchase_count").alias("purchaseCount"), F.col("exit_count").alias("exitCount"),
        F.col("conversion_rate").alias("conversionRate"), F.col("computed_at").alias("computedAt"),
    ), JSON_OPTIONS)


def session_metric_json() -> Column:
    return F.to_json(F.struct(
        F.col("session_id").alias("sessionId"), F.col("user_id").alias("userId"),
        F.col("window_start").alias("windowStart"), F.col("window_end").alias("windowEnd"),
        F.col("total_events").alias("totalEvents"), F.col("has_purchase").alias("hasPurchase"),
    ), JSON_OPTIONS)


def publish_metrics(product_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Product and session metric rows as keyed JSON records on their own topics."""
    products = product_rows.select(F.lit("product-metrics").alias("topic"),
                                   F.col("product_id").cast("string").alias("record_key"),
                                   product_metric_json().alias("value"))
    sessions = session_rows.select(F.lit("session-events").alias("topic"), F.col("session_id").alias("record_key"),
                                   session_metric_json().alias("value"))
    return products.unionByName(sessions)


def dead_letters(dead_letter_log: DataFrame, rejected: DataFrame) -> DataFrame:
    """Failed publications and rejected requests with payload, reason and time."""
    published = dead_letter_log.select(
        F.lit("publish").alias("source"), F.col("record_key").alias("dead_key"), "payload",
        F.lit(None).cast("string").alias("reason"), F.col("record_time").alias("dead_at"))
    ingest = rejected.select(
        F.lit("ingest").alias("source"), F.col("request_id").cast("string").alias("dead_key"),
        F.col("body").alias("payload"), "reason", F.col("received_at").alias("dead_at"))
    return published.unionByName(ingest)


def write_keyed(records: DataFrame, target: str, topic: str | None = None, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> None:
    """Write keyed records (record_key, value) to a Kafka topic or a file folder.

    With ``fmt="kafka"`` the target is the broker list; otherwise the target is
    a folder the records are appended to in ``fmt``.
    """
    if fmt == "kafka":
        (records.select(F.col("record_key").alias("key"), "value").write.format("kafka")
         .option("kafka.bootstrap.servers", target).option("topic", topic).options(**(options or {})).save())
    else:
        records.write.mode("append").format(fmt).options(**(options or {})).save(target)
