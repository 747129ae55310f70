"""Decoding of the raw event topic into typed events."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickpulse.functions import json as J

PAYLOAD_FIELDS = ["eventId", "userId", "sessionId", "eventType", "productId", "categoryId", "price", "metadata",
                  "eventTime"]
EVENT_COLUMNS = ["event_id", "user_id", "session_id", "event_type", "product_id", "category_id", "price", "metadata",
                 "event_time"]


def decode_event_log(log: DataFrame) -> DataFrame:
    """Decode each non-null payload into a typed event and flag what does not decode.

    A record is corrupt when its payload is no JSON object, userId or
    productId is neither an integer nor integer text, eventType is not one of
    the six types ignoring case, or eventTime is neither ISO-8601 text nor
    epoch seconds; its event fields are then all null. Missing fields are null,
    unknown fields are ignored, and event_time is cut to milliseconds.
    Tombstones (null payloads) are skipped. Decoding is a projection: parse,
    extract fields, type them, flag, in that order, each computed once per row.
    """
    records = log.where(F.col("payload").isNotNull()).withColumn("_v", J.parse_object(F.col("payload")))
    fields = J.extract_fields(records, F.col("_v"), PAYLOAD_FIELDS)
    typed = fields.select(
        "log_partition", "log_offset", "record_key", "record_time", "payload",
        F.col("_v").isNull().alias("_not_object"),
        *[J.is_missing(J.f(n)).alias(f"_missing_{n}") for n in ("userId", "productId", "eventType", "eventTime")],
        J.as_text(J.f("eventId")).alias("event_id"),
        J.as_integer(J.f("userId")).alias("user_id"),
        J.as_text(J.f("sessionId")).alias("session_id"),
        J.canonical_event_type(J.as_text(J.f("eventType"))).alias("event_type"),
        J.as_integer(J.f("productId")).alias("product_id"),
        J.as_text(J.f("categoryId")).alias("category_id"),
        J.as_double(J.f("price")).alias("price"),
        J.as_json_text(J.f("metadata")).alias("metadata"),
        J.as_instant(J.f("eventTime")).alias("event_time"),
    )
    c = F.col
    corrupt = (
        c("_not_object")
        | (~c("_missing_userId") & c("user_id").isNull())
        | (~c("_missing_productId") & c("product_id").isNull())
        | (~c("_missing_eventType") & c("event_type").isNull())
        | (~c("_missing_eventTime") & c("event_time").isNull())
    )
    flagged = J.settle(typed.withColumn("corrupt", corrupt))
    return flagged.select(
        "log_partition", "log_offset", "record_key", "record_time", "corrupt",
        *[F.when(~F.col("corrupt"), F.col(name)).alias(name) for name in EVENT_COLUMNS],
        "payload",
    )


def records_naming(log: DataFrame, event_ids: DataFrame) -> DataFrame:
    """The records of ``log`` whose payload has an eventId in ``event_ids`` (event_id), which are broadcast.

    Reads one field of each payload, so what follows decodes only these records in full.
    """
    parsed = log.withColumn("_v", J.parse_object(F.col("payload")))
    named = J.extract_fields(parsed, F.col("_v"), ["eventId"]).select(*log.columns, J.as_text(J.f("eventId")).alias("event_id"))
    return J.settle(named).join(F.broadcast(event_ids), "event_id", "left_semi").select(*log.columns)


def corrupt_records(decoded: DataFrame) -> DataFrame:
    """Records that did not decode, with their payload and a reason, for dead letters."""
    return decoded.where("corrupt").select(
        "log_partition", "log_offset", "record_key", "record_time", "payload",
        F.lit("payload does not decode as an event").alias("reason"))
