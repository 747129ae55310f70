"""Record-level operators: dedup by log position, filters and keyed branches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.schemas import CONVERSION_EVENT_TYPES, PRODUCT_EVENT_TYPES

LOG_POSITION = ["log_partition", "log_offset"]


def distinct_records(events: DataFrame) -> DataFrame:
    """One row per log position.

    Copies at one (log_partition, log_offset) are verbatim, so distinct rows that
    include the position are distinct records, and hash aggregation finds them
    without sorting. Call this after filtering and projecting: the shuffle then
    carries only the rows and columns the caller keeps, and the position in the
    key spreads them evenly whatever the skew of products or users.
    """
    return events.distinct()


def is_product_event(include_exits: bool = False) -> Column:
    """Clicks, add-to-carts and purchases (and exits, if asked) that name a product."""
    types = PRODUCT_EVENT_TYPES + (("EXIT",) if include_exits else ())
    return F.col("product_id").isNotNull() & F.col("event_type").isin(*types)


def product_events(events: DataFrame, include_exits: bool = False,
                   columns: tuple[str, ...] = ("log_partition", "log_offset", "event_id", "user_id",
                                               "session_id", "event_type", "product_id", "event_time")) -> DataFrame:
    """The events product metrics count, one row per log position."""
    return distinct_records(events.where(is_product_event(include_exits)).select(*columns))


def conversion_events(events: DataFrame) -> DataFrame:
    """Add-to-carts and purchases, with or without a product, one row per log position."""
    cols = ("log_partition", "log_offset", "event_id", "user_id", "session_id", "event_type",
            "product_id", "price", "event_time")
    return distinct_records(events.where(F.col("event_type").isin(*CONVERSION_EVENT_TYPES)).select(*cols))


def keyed_events(events: DataFrame) -> DataFrame:
    """Key each record for the product, session and user branches; null keys get no row.

    One pass: each record explodes into at most three (branch, key) rows.
    """
    product_key = F.when(is_product_event(), F.col("product_id").cast("string"))
    keys = F.array(
        F.struct(F.lit("product").alias("branch"), product_key.alias("key")),
        F.struct(F.lit("session").alias("branch"), F.col("session_id").alias("key")),
        F.struct(F.lit("user").alias("branch"), F.col("user_id").cast("string").alias("key")),
    )
    base = distinct_records(
        events.where(F.col("session_id").isNotNull() | F.col("user_id").isNotNull() | is_product_event())
        .select(*LOG_POSITION, "event_id", "event_time", "event_type", "product_id", "session_id", "user_id")
    )
    return (
        base.select(*LOG_POSITION, "event_id", "event_time", F.explode(keys).alias("k"))
        .where(F.col("k.key").isNotNull())
        .select(F.col("k.branch").alias("branch"), F.col("k.key").alias("key"), *LOG_POSITION, "event_id", "event_time")
    )


def open_carts(events: DataFrame) -> DataFrame:
    """Per user and product, the add-to-carts that no purchase followed at the same time or later.

    Repeats of an event id count once. The last purchase per user and product
    is all that decides, so purchases join as one row per pair.
    """
    pair = ["user_id", "product_id"]
    wanted = events.select("event_id", *pair, "event_type", "event_time", *LOG_POSITION)
    rows = deduplicate_events(wanted).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
    last_buys = rows.where(F.col("event_type") == "PURCHASE").groupBy(*pair).agg(F.max("event_time").alias("bought_at"))
    adds = rows.where(F.col("event_type") == "ADD_TO_CART").groupBy(*pair, "event_time").agg(F.count("*").alias("n"))
    still_open = adds.join(last_buys, pair, "left").where(
        F.col("bought_at").isNull() | (F.col("event_time") > F.col("bought_at")))
    return still_open.groupBy(*pair).agg(
        F.sum("n").alias("add_count"), F.min("event_time").alias("first_added_at"), F.max("event_time").alias("last_added_at"))


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per event id: the copy at the smallest (log_partition, log_offset).

    Redeliveries carry the same event id at later offsets. Ranking within each
    event id lets Spark apply the limit of one per id before the shuffle
    (a partial group limit), so only candidate rows are exchanged.
    """
    w = Window.partitionBy("event_id").orderBy(*LOG_POSITION)
    return events.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
