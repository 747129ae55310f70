"""Set-based merges of newly computed metrics into stored history.

A merge is one full outer join on the table key: matched keys take the new
values, new keys are inserted, stored keys without news are kept. Applying the
same new rows twice gives the same table, because every written value is an
absolute count, never an increment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

PRODUCT_KEY = ["product_id", "window_start", "window_type"]
PRODUCT_VALUES = ["click_count", "cart_count", "purchase_count", "exit_count", "conversion_rate"]
PRODUCT_HISTORY_COLUMNS = ["id", "product_id", "window_start", "window_end", "window_type", *PRODUCT_VALUES, "created_at"]
SESSION_HISTORY_COLUMNS = ["session_id", "user_id", "start_time", "end_time", "total_events", "pages_visited", "purchased"]


def lookup_metrics(new: DataFrame, stored: DataFrame) -> DataFrame:
    """For each new product window, the id and clicks of the stored row with its key, if any."""
    found = stored.select(*PRODUCT_KEY, F.col("id").alias("stored_id"), F.col("click_count").alias("stored_click_count"))
    return new.select(*PRODUCT_KEY).join(found, PRODUCT_KEY, "left")


def upsert_product_metrics(stored: DataFrame, new: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Merge product metric rows into product history on (product, window start, type).

    A matched key keeps its id, window_end and created_at and takes the four
    counts and the rate. A new key gets a fresh id above every stored id and
    created_at equal to its computed_at. The largest stored id is a scalar
    subquery, so the plan stays lazy and nothing is collected. Pass all used
    ``ids`` where ``stored`` is a part of the history.
    """
    s = stored.select(*PRODUCT_HISTORY_COLUMNS).withColumn("_stored", F.lit(True))
    n = new.select(*PRODUCT_KEY, "window_end", *PRODUCT_VALUES, "computed_at").withColumn("_new", F.lit(True))
    n = n.select(*PRODUCT_KEY, *[F.col(c).alias(f"new_{c}") for c in ["window_end", *PRODUCT_VALUES, "computed_at"]], "_new")
    max_id = (stored if ids is None else ids).select(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    joined = s.join(n, PRODUCT_KEY, "full_outer")
    is_new_key = F.col("_stored").isNull()
    fresh_id = max_id + F.lit(1) + F.monotonically_increasing_id()
    out = joined.select(
        F.coalesce("id", fresh_id).alias("id"),
        "product_id", "window_start",
        F.when(is_new_key, F.col("new_window_end")).otherwise(F.col("window_end")).alias("window_end"),
        "window_type",
        *[F.when(F.col("_new").isNotNull(), F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in PRODUCT_VALUES],
        F.when(is_new_key, F.col("new_computed_at")).otherwise(F.col("created_at")).alias("created_at"),
    )
    return out


def session_updates(windows: DataFrame) -> DataFrame:
    """Collapse new session windows to one update per session id, in window_start order.

    The first window gives the start, the earliest window with a user gives the
    user, and the last window gives end, total and purchase flag.
    """
    return windows.groupBy("session_id").agg(
        F.min("window_start").alias("new_start"),
        F.min_by("user_id", F.when(F.col("user_id").isNotNull(), F.col("window_start"))).alias("new_user"),
        F.max_by(F.struct(F.col("window_end").alias("end"), F.col("total_events").alias("total"),
                          F.col("has_purchase").alias("purchase")), "window_start").alias("last"),
    )


def upsert_session_metrics(stored: DataFrame, windows: DataFrame) -> DataFrame:
    """Merge session windows into the session table, one row per session id.

    A stored id keeps user, start and pages_visited and takes the last window's
    end, total and purchase flag. A new id is inserted only when some window
    has a user, since the table requires one; pages_visited starts at 0.
    """
    s = stored.select(*SESSION_HISTORY_COLUMNS).withColumn("_stored", F.lit(True))
    u = session_updates(windows).withColumn("_new", F.lit(True))
    joined = s.join(u, "session_id", "full_outer")
    is_new_key = F.col("_stored").isNull()
    has_news = F.col("_new").isNotNull()
    out = joined.select(
        "session_id",
        F.when(is_new_key, F.col("new_user")).otherwise(F.col("user_id")).alias("user_id"),
        F.when(is_new_key, F.col("new_start")).otherwise(F.col("start_time")).alias("start_time"),
        F.when(has_news, F.col("last.end")).otherwise(F.col("end_time")).alias("end_time"),
        F.when(has_news, F.col("last.total")).otherwise(F.col("total_events")).cast("long").alias("total_events"),
        F.when(is_new_key, F.lit(0)).otherwise(F.col("pages_visited")).cast("long").alias("pages_visited"),
        F.when(has_news, F.col("last.purchase")).otherwise(F.col("purchased")).alias("purchased"),
        is_new_key.alias("_inserted"),
    )
    return out.where(~F.col("_inserted") | F.col("user_id").isNotNull()).drop("_inserted")
