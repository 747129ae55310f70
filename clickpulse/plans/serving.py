"""Queries for latest-value views, leaderboards and the dashboard row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.operators import history, product_windows, serving
from clickpulse.plans.product_metrics import TUMBLING_PRODUCT_METRICS_SQL, ALL_PRODUCT_METRICS_SQL
from clickpulse.plans.jobs import PRODUCT_VIEWS
from clickpulse.schemas import TUMBLING_5M
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sources.tables import read_table

# Reference instants when none is given.
DASHBOARD_AS_OF = "2024-03-05T12:00:00Z"
FALLBACK_AS_OF = "2024-03-04T12:00:00Z"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_events")


def latest_product_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The stored view of the latest window per product and window type, after writing the event table's windows."""
    store = MetricStore(job_dir(spark, "latest_product_metrics", run_id))
    rows = product_windows.all_windows(_events(spark, base_dir))
    store.update_view("latest_product_metrics", rows)
    return store.read_view(spark, "latest_product_metrics").select("product_id", "window_type", *serving.METRIC_VALUES)


def leaderboard_scores(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The stored score table, the clicks of each product's latest tumbling window, after writing the event table's."""
    store = MetricStore(job_dir(spark, "leaderboard_scores", run_id))
    store.update_view("leaderboard", product_windows.tumbling_windows(_events(spark, base_dir)))
    return store.leaderboard_scores(spark)


def window_click_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per window type and start, every product's clicks."""
    return serving.window_click_snapshot(product_windows.all_windows(_events(spark, base_dir)))


def click_leaderboard(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Top n products by click score."""
    return serving.click_leaderboard(_events(spark, base_dir), n)


def recent_click_leaderboard(spark: SparkSession, base_dir: str, n: int = 10, as_of: str = DASHBOARD_AS_OF,
                             max_age_seconds: int = 300) -> DataFrame:
    """Top n products by the clicks of a tumbling window no older than ``max_age``."""
    return serving.recent_click_leaderboard(_events(spark, base_dir), as_of, n, max_age_seconds)


def leaderboard_with_fallback(spark: SparkSession, base_dir: str, n: int = 10, as_of: str = FALLBACK_AS_OF) -> DataFrame:
    """The live board, or the top stored tumbling windows of the last five minutes when it is empty."""
    live = serving.click_leaderboard(_events(spark, base_dir), n)
    return serving.leaderboard_with_fallback(live, read_table(spark, base_dir, "product_window_metrics"), as_of, n)


def dashboard_summary(spark: SparkSession, base_dir: str, as_of: str = DASHBOARD_AS_OF) -> DataFrame:
    """The dashboard row at ``as_of``."""
    events = _events(spark, base_dir)
    board = serving.leaderboard_with_fallback(
        serving.click_leaderboard(events, 10), read_table(spark, base_dir, "product_window_metrics"), as_of, 10)
    return serving.dashboard_summary(events, board, as_of)


def restore_serving_views(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Rebuild the latest-value views and the leaderboard from stored history, after the views were lost.

    No event is recounted. Returns the latest stored window per product and
    window type; products with a tumbling window have their click score, and
    the ten best their rank on the board.
    """
    store = MetricStore(job_dir(spark, "restore_serving_views", run_id))
    stored = read_table(spark, base_dir, "product_window_metrics")
    window = ["product_id", "window_type", "window_start"]
    ids = stored.groupBy(*window).agg(F.max("id").alias("id"))
    rows = history.metrics_response(stored.join(ids, [*window, "id"], "left_semi"))
    for name in PRODUCT_VIEWS:
        store.update_view(name, rows)
    store.update_view("latest_session_metrics", read_table(spark, base_dir, "session_metrics").select(
        "session_id", "user_id", F.col("start_time").alias("window_start"), F.col("end_time").alias("window_end"),
        "total_events", F.col("purchased").alias("has_purchase")))
    scores = store.leaderboard_scores(spark)
    board = serving.rank_scores(scores, 10).select("product_id", F.col("rank").alias("board_rank"))
    scored = scores.join(board, "product_id", "left").withColumn("window_type", F.lit(TUMBLING_5M))
    latest = store.read_view(spark, "latest_product_metrics").select("product_id", "window_type", *serving.METRIC_VALUES)
    return latest.join(scored, ["product_id", "window_type"], "left").select(*latest.columns, "click_score", "board_rank")


RESTORE_SERVING_VIEWS_SQL = """
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY product_id, window_type ORDER BY window_start DESC, id DESC) AS newest
  FROM product_window_metrics),
scored AS (
  SELECT product_id, window_type, window_start, window_end, coalesce(click_count, 0) AS click_count,
         coalesce(cart_count, 0) AS cart_count, coalesce(purchase_count, 0) AS purchase_count,
         coalesce(exit_count, 0) AS exit_count, conversion_rate,
         CASE WHEN window_type = 'TUMBLING_5M' THEN CAST(coalesce(click_count, 0) AS DOUBLE) END AS click_score
  FROM latest WHERE newest = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY window_type ORDER BY click_score DESC, CAST(product_id AS VARCHAR) DESC) AS pos
  FROM scored)
SELECT * EXCLUDE (pos), CASE WHEN window_type = 'TUMBLING_5M' AND pos <= 10 THEN CAST(pos AS INTEGER) END AS board_rank
FROM ranked
"""

LEADERBOARD_SCORES_SQL = f"""
SELECT product_id, CAST(arg_max(click_count, window_start) AS DOUBLE) AS click_score
FROM ({TUMBLING_PRODUCT_METRICS_SQL}) GROUP BY product_id
"""

CLICK_LEADERBOARD_SQL = f"""
SELECT product_id, click_score,
       CAST(row_number() OVER (ORDER BY click_score DESC, CAST(product_id AS VARCHAR) DESC) AS INTEGER) AS rank
FROM ({LEADERBOARD_SCORES_SQL})
ORDER BY click_score DESC, CAST(product_id AS VARCHAR) DESC LIMIT 10
"""

LATEST_PRODUCT_METRICS_SQL = f"""
SELECT product_id, window_type, max(window_start) AS window_start,
       arg_max(window_end, window_start) AS window_end, arg_max(click_count, window_start) AS click_count,
       arg_max(cart_count, window_start) AS cart_count, arg_max(purchase_count, window_start) AS purchase_count,
       arg_max(exit_count, window_start) AS exit_count, arg_max(conversion_rate, window_start) AS conversion_rate
FROM ({ALL_PRODUCT_METRICS_SQL}) GROUP BY product_id, window_type
"""

WINDOW_CLICK_SNAPSHOT_SQL = f"SELECT window_type, window_start, product_id, click_count FROM ({ALL_PRODUCT_METRICS_SQL})"

RECENT_CLICK_LEADERBOARD_SQL = f"""
WITH t AS (SELECT * FROM ({TUMBLING_PRODUCT_METRICS_SQL}) WHERE window_start <= TIMESTAMPTZ '2024-03-05 12:00:00+00'),
s AS (SELECT product_id, max(window_start) AS ws, CAST(arg_max(click_count, window_start) AS DOUBLE) AS click_score
      FROM t GROUP BY product_id)
SELECT product_id, click_score,
       CAST(row_number() OVER (ORDER BY click_score DESC, CAST(product_id AS VARCHAR) DESC) AS INTEGER) AS rank
FROM s WHERE ws >= TIMESTAMPTZ '2024-03-05 11:55:00+00'
ORDER BY click_score DESC, CAST(product_id AS VARCHAR) DESC LIMIT 10
"""

LEADERBOARD_WITH_FALLBACK_SQL = f"""
WITH live AS ({CLICK_LEADERBOARD_SQL}),
hist AS (
  SELECT product_id, CAST(coalesce(click_count, 0) AS DOUBLE) AS click_score,
         CAST(row_number() OVER (ORDER BY click_count DESC NULLS FIRST, product_id, window_start) AS INTEGER) AS rank
  FROM product_window_metrics
  WHERE window_type = 'TUMBLING_5M' AND window_start >= TIMESTAMPTZ '2024-03-04 11:55:00+00'
  ORDER BY rank LIMIT 10)
SELECT * FROM live
UNION ALL
SELECT * FROM hist WHERE NOT EXISTS (SELECT 1 FROM live)
"""
