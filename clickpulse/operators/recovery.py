"""Sorting out dead-lettered events after an outage."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickpulse.sinks.records import record_key
from clickpulse.sources.event_log import decode_event_log, records_naming

# Up to so many letters, their event ids are sent to the log; beyond, the ids of the log are shuffled.
FEW_LETTERS = 100_000


def redrive_outcomes(letters: DataFrame, log: DataFrame) -> DataFrame:
    """What becomes of each dead letter, with the key to publish it under.

    A letter is 'unreadable' if its payload does not decode as an event,
    'present' if the log already holds its event, 'repeated' if an earlier
    readable letter carries the same event, and else 'republished'. What is known
    of an event id is brought to one row first, so letters that repeat one id
    very often meet it in a join that adaptive execution can split. Where letters
    are few, only log records that name one of their events are decoded.
    """
    decoded = decode_event_log(letters.withColumn("log_partition", F.lit(0))).select(
        "log_offset", F.col("record_key").alias("event_id"), "record_time", "payload", "corrupt",
        record_key(F.col("user_id"), F.col("session_id")).alias("key"))
    empty = letters.where(F.col("payload").isNull()).select(
        "log_offset", F.col("record_key").alias("event_id"), "record_time", "payload", F.lit(True).alias("corrupt"),
        F.lit(None).cast("string").alias("key"))
    letter_ids = letters.select(F.col("record_key").alias("event_id"))
    if letter_ids.limit(FEW_LETTERS + 1).count() <= FEW_LETTERS:
        log = records_naming(log, letter_ids)
    in_log = decode_event_log(log).where(~F.col("corrupt")).select("event_id").distinct().withColumn("in_log", F.lit(True))
    first = decoded.where(~F.col("corrupt")).groupBy("event_id").agg(F.min("log_offset").alias("first_offset"))
    known = first.join(in_log, "event_id", "left")
    outcome = (F.when(F.col("corrupt"), "unreadable").when(F.col("in_log"), "present")
               .when(F.col("log_offset") > F.col("first_offset"), "repeated").otherwise("republished"))
    return decoded.unionByName(empty).join(known, "event_id", "left").withColumn("outcome", outcome).select(
        "log_offset", "event_id", "outcome", F.when(F.col("outcome") == "republished", F.col("key")).alias("publish_key"),
        "record_time", "payload")
