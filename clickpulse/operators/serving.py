"""Latest-value views, leaderboards and the dashboard row.

Views keep the most recent window per key with ``max_by``, which aggregates
map-side. Leaderboards sort with a total order and cut with ``limit`` before
numbering, so ranking runs over at most n rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.functions.timecols import add_seconds, ts_lit
from clickpulse.operators.history import top_clicked_since
from clickpulse.operators.presence import active_users
from clickpulse.operators.product_windows import tumbling_windows
from clickpulse.schemas import SESSION_ROW_COLUMNS, TUMBLING_5M, WINDOW_SECONDS

METRIC_VALUES = ["window_start", "window_end", "click_count", "cart_count", "purchase_count", "exit_count", "conversion_rate"]


def latest_product_metrics(metrics: DataFrame) -> DataFrame:
    """Per (product, window type), the bounds, counts and rate of the latest window."""
    latest = metrics.groupBy("product_id", "window_type").agg(
        F.max_by(F.struct(*METRIC_VALUES), "window_start").alias("m"))
    return latest.select("product_id", "window_type", *[F.col(f"m.{c}").alias(c) for c in METRIC_VALUES])


def leaderboard_scores(tumbling: DataFrame) -> DataFrame:
    """Click score per product: clicks of its latest tumbling window, as a double.

    Scores never expire: an idle product keeps the score of its last window.
    """
    return tumbling.groupBy("product_id").agg(
        F.max_by("click_count", "window_start").cast("double").alias("click_score"))


def window_click_snapshot(metrics: DataFrame) -> DataFrame:
    """Per window type and start, every product's clicks, in long form."""
    return metrics.select("window_type", "window_start", "product_id", "click_count")


def latest_session_metrics(sessions: DataFrame) -> DataFrame:
    """Per session id, the row of its latest session window."""
    values = [c for c in SESSION_ROW_COLUMNS if c != "session_id"]
    latest = sessions.groupBy("session_id").agg(F.max_by(F.struct(*values), "window_start").alias("s"))
    return latest.select("session_id", *[F.col(f"s.{c}").alias(c) for c in values])


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("n must be at least 1")


def rank_scores(scores: DataFrame, n: int = 10) -> DataFrame:
    """Top n by click_score descending, ties by product id as text descending, ranked 1..n."""
    _check_n(n)
    order = [F.col("click_score").desc(), F.col("product_id").cast("string").desc()]
    top = scores.orderBy(*order).limit(n)
    return top.select(
        "product_id", "click_score",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )


def click_leaderboard(events: DataFrame, n: int = 10) -> DataFrame:
    """The live leaderboard over the event table."""
    return rank_scores(leaderboard_scores(tumbling_windows(events)), n)


def recent_click_leaderboard(events: DataFrame, as_of: str | dt.datetime, n: int = 10, max_age_seconds: int = 300,
                             size_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """A leaderboard that forgets idle products.

    A product's score is the clicks of its latest tumbling window starting at
    or before ``as_of``, and the product is shown only when that window starts
    within ``max_age`` of ``as_of``. Only windows in that age range can qualify,
    so only the events that fall in them are read.
    """
    as_of_ts = ts_lit(as_of)
    lo = add_seconds(as_of_ts, -max_age_seconds)
    t = F.col("event_time")
    recent_events = events.where((t >= add_seconds(lo, -size_seconds)) & (t < add_seconds(as_of_ts, size_seconds)))
    windows = tumbling_windows(recent_events, size_seconds).where(
        (F.col("window_start") <= as_of_ts) & (F.col("window_start") >= lo))
    return rank_scores(leaderboard_scores(windows), n)


def leaderboard_with_fallback(live: DataFrame, stored: DataFrame, as_of: str | dt.datetime, n: int = 10,
                              lookback_seconds: int = 300) -> DataFrame:
    """The live board, or, only when it is empty, the top stored tumbling windows
    since ``as_of - lookback``.

    Both candidates are cut to n rows first; choosing between them is a window
    over at most 2n rows, with no join.
    """
    _check_n(n)
    since = add_seconds(ts_lit(as_of), -lookback_seconds)
    history = top_clicked_since(stored, TUMBLING_5M, since, n).select(
        "product_id", F.col("click_count").cast("double").alias("click_score"), "rank")
    both = live.select("product_id", "click_score", "rank", F.lit(1).alias("_live")).unionByName(
        history.select("product_id", "click_score", "rank", F.lit(0).alias("_live")))
    return (
        both.withColumn("_has_live", F.max("_live").over(Window.partitionBy()))
        .where(F.col("_live") == F.col("_has_live"))
        .select("product_id", "click_score", "rank")
    )


def dashboard_summary(events: DataFrame, board: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """One row: active users at ``as_of``, the board as an array ordered by rank,
    the sum of its scores as whole numbers, and ``as_of`` as generated_at.

    Users and board entries are unioned and reduced in one global aggregate,
    which combines map-side; there is no join.
    """
    users = active_users(events, as_of).select(
        F.col("user_id"), F.lit(None).cast("double").alias("click_score"),
        F.lit(None).cast("struct<rank:int,product_id:bigint,click_score:double>").alias("entry"))
    entries = board.select(
        F.lit(None).cast("long").alias("user_id"), "click_score",
        F.struct("rank", "product_id", "click_score").alias("entry"))
    ordered = F.sort_array(F.collect_list("entry"))
    return users.unionByName(entries).agg(
        F.count("user_id").alias("active_users"),
        F.coalesce(F.sum(F.col("click_score").cast("long")), F.lit(0)).cast("long").alias("total_events_5min"),
        F.transform(ordered, lambda e: F.struct(
            e["product_id"].alias("product_id"), e["click_score"].alias("click_score"), e["rank"].alias("rank"))
        ).alias("top_clicked_products"),
        ts_lit(as_of).alias("generated_at"),
    )

