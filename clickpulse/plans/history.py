"""Queries over stored product and session history, and merges into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.functions.timecols import add_seconds, ts_lit
from clickpulse.operators import audit, history, merge, product_windows, sessions
from clickpulse.plans.product_metrics import ALL_PRODUCT_METRICS_SQL
from clickpulse.plans.sessions_presence import SESSION_METRICS_SQL
from clickpulse.schemas import WINDOW_SECONDS
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sources.tables import read_table

# Defaults for the history reads when no parameter is given.
DEFAULT_PRODUCT = 100042
DEFAULT_WINDOW_TYPE = "TUMBLING_5M"


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_window_metrics")


def _sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_metrics")


def metrics_response(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored product history in its read form."""
    return history.metrics_response(_products(spark, base_dir))


def product_history(spark: SparkSession, base_dir: str, product_id: int = DEFAULT_PRODUCT,
                    window_type: str = DEFAULT_WINDOW_TYPE, start: str = "2024-03-03T00:00:00Z",
                    end: str = "2024-03-05T00:00:00Z") -> DataFrame:
    """One product's stored windows between two instants, both inclusive, oldest first."""
    return history.product_history(_products(spark, base_dir), product_id, window_type, start, end)


def latest_product_windows(spark: SparkSession, base_dir: str, product_id: int = DEFAULT_PRODUCT,
                           window_type: str = DEFAULT_WINDOW_TYPE, page: int = 0, size: int = 20) -> DataFrame:
    """One page of a product's stored windows, newest first."""
    return history.latest_product_windows(_products(spark, base_dir), product_id, window_type, page, size)


def top_clicked_since(spark: SparkSession, base_dir: str, window_type: str = DEFAULT_WINDOW_TYPE,
                      since: str = "2024-03-04T12:00:00Z", n: int = 10) -> DataFrame:
    """The n stored windows of one type with the most clicks since a time."""
    return history.top_clicked_since(_products(spark, base_dir), window_type, since, n)


def sessions_by_user(spark: SparkSession, base_dir: str, user_id: int = 42) -> DataFrame:
    """All stored sessions of one user."""
    return history.sessions_by_user(_sessions(spark, base_dir), user_id)


def recent_sessions(spark: SparkSession, base_dir: str, since: str = "2024-03-05T00:00:00Z",
                    page: int = 0, size: int = 20) -> DataFrame:
    """One page of stored sessions started at or after a time, newest first."""
    return history.recent_sessions(_sessions(spark, base_dir), since, page, size)


def purchase_sessions_since(spark: SparkSession, base_dir: str, since: str = "2024-03-04T00:00:00Z") -> DataFrame:
    """Number of stored sessions with a purchase started at or after a time."""
    return history.purchase_sessions_since(_sessions(spark, base_dir), since)


def lookup_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each newly computed product window, the stored row with its key."""
    new = product_windows.all_windows(read_table(spark, base_dir, "user_events"))
    return merge.lookup_metrics(new, _products(spark, base_dir))


def upsert_product_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored product history after writing the product windows of the event table into it."""
    store = MetricStore(job_dir(spark, "upsert_product_metrics", run_id))
    store.seed(spark, products=_products(spark, base_dir))
    store.merge_products(spark, product_windows.all_windows(read_table(spark, base_dir, "user_events")))
    return store.read_products(spark)


def upsert_session_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The stored session table after writing the sessions of the event table into it."""
    store = MetricStore(job_dir(spark, "upsert_session_metrics", run_id))
    store.seed(spark, sessions=_sessions(spark, base_dir))
    store.merge_sessions(spark, sessions.session_windows(read_table(spark, base_dir, "user_events")))
    return store.read_sessions(spark)


def reconcile_product_history(spark: SparkSession, base_dir: str, start: str = "2024-03-04T00:00:00Z",
                              end: str = "2024-03-06T00:00:00Z") -> DataFrame:
    """Windows starting in [start, end) whose stored row is missing, wrong or unexplained by the events."""
    def in_range(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("window_start") >= ts_lit(start)) & (F.col("window_start") < ts_lit(end)))

    # Only events within one window length, and a millisecond, of the range can fall in its windows.
    near = WINDOW_SECONDS + 0.001
    events = read_table(spark, base_dir, "user_events").where(
        F.col("event_time").between(add_seconds(ts_lit(start), -near), add_seconds(ts_lit(end), near)))
    return audit.reconcile_history(in_range(product_windows.all_windows(events)), in_range(_products(spark, base_dir)))


_COUNTS = """coalesce(click_count, 0) AS click_count, coalesce(cart_count, 0) AS cart_count,
       coalesce(purchase_count, 0) AS purchase_count, coalesce(exit_count, 0) AS exit_count"""

METRICS_RESPONSE_SQL = f"""
SELECT product_id, window_type, window_start, window_end, {_COUNTS}, conversion_rate FROM product_window_metrics
"""

PRODUCT_HISTORY_SQL = f"""
SELECT product_id, window_type, window_start, window_end, {_COUNTS}, conversion_rate FROM product_window_metrics
WHERE product_id = 100042 AND window_type = 'TUMBLING_5M'
  AND window_start BETWEEN TIMESTAMPTZ '2024-03-03 00:00:00+00' AND TIMESTAMPTZ '2024-03-05 00:00:00+00'
ORDER BY window_start
"""

LATEST_PRODUCT_WINDOWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY window_start DESC) AS INTEGER) AS pos, * FROM product_window_metrics
WHERE product_id = 100042 AND window_type = 'TUMBLING_5M'
ORDER BY window_start DESC LIMIT 20
"""

TOP_CLICKED_SINCE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY click_count DESC NULLS FIRST, product_id, window_start) AS INTEGER) AS rank,
       product_id, window_type, window_start, window_end, {_COUNTS}, conversion_rate
FROM product_window_metrics
WHERE window_type = 'TUMBLING_5M' AND window_start >= TIMESTAMPTZ '2024-03-04 12:00:00+00'
ORDER BY rank LIMIT 10
"""

SESSIONS_BY_USER_SQL = "SELECT * FROM session_metrics WHERE user_id = 42"

RECENT_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY start_time DESC, session_id) AS INTEGER) AS pos, * FROM session_metrics
WHERE start_time >= TIMESTAMPTZ '2024-03-05 00:00:00+00'
ORDER BY start_time DESC, session_id LIMIT 20
"""

PURCHASE_SESSIONS_SINCE_SQL = """
SELECT count(*) AS purchase_sessions FROM session_metrics
WHERE purchased AND start_time >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
"""

LOOKUP_METRICS_SQL = f"""
SELECT n.product_id, n.window_start, n.window_type, s.id AS stored_id, s.click_count AS stored_click_count
FROM ({ALL_PRODUCT_METRICS_SQL}) n
LEFT JOIN product_window_metrics s
  ON s.product_id = n.product_id AND s.window_start = n.window_start AND s.window_type = n.window_type
"""

# Fresh ids and insert times of new keys are not fixed, so they are left out.
UPSERT_PRODUCT_METRICS_SQL = f"""
SELECT coalesce(s.product_id, n.product_id) AS product_id, coalesce(s.window_start, n.window_start) AS window_start,
       coalesce(s.window_type, n.window_type) AS window_type,
       CASE WHEN s.product_id IS NULL THEN n.window_end ELSE s.window_end END AS window_end,
       CASE WHEN n.product_id IS NULL THEN s.click_count ELSE n.click_count END AS click_count,
       CASE WHEN n.product_id IS NULL THEN s.cart_count ELSE n.cart_count END AS cart_count,
       CASE WHEN n.product_id IS NULL THEN s.purchase_count ELSE n.purchase_count END AS purchase_count,
       CASE WHEN n.product_id IS NULL THEN s.exit_count ELSE n.exit_count END AS exit_count,
       CASE WHEN n.product_id IS NULL THEN s.conversion_rate ELSE n.conversion_rate END AS conversion_rate
FROM product_window_metrics s
FULL OUTER JOIN ({ALL_PRODUCT_METRICS_SQL}) n
  ON s.product_id = n.product_id AND s.window_start = n.window_start AND s.window_type = n.window_type
"""

UPSERT_SESSION_METRICS_SQL = f"""
WITH w AS ({SESSION_METRICS_SQL}),
u AS (
  SELECT session_id, min(window_start) AS new_start,
         arg_min(user_id, window_start) FILTER (WHERE user_id IS NOT NULL) AS new_user,
         arg_max(window_end, window_start) AS last_end, arg_max(total_events, window_start) AS last_total,
         arg_max(has_purchase, window_start) AS last_purchase
  FROM w GROUP BY session_id),
m AS (
  SELECT coalesce(s.session_id, u.session_id) AS session_id,
         CASE WHEN s.session_id IS NULL THEN u.new_user ELSE s.user_id END AS user_id,
         CASE WHEN s.session_id IS NULL THEN u.new_start ELSE s.start_time END AS start_time,
         CASE WHEN u.session_id IS NULL THEN s.end_time ELSE u.last_end END AS end_time,
         CAST(CASE WHEN u.session_id IS NULL THEN s.total_events ELSE u.last_total END AS BIGINT) AS total_events,
         CAST(CASE WHEN s.session_id IS NULL THEN 0 ELSE s.pages_visited END AS BIGINT) AS pages_visited,
         CASE WHEN u.session_id IS NULL THEN s.purchased ELSE u.last_purchase END AS purchased,
         s.session_id IS NULL AS inserted
  FROM session_metrics s FULL OUTER JOIN u ON s.session_id = u.session_id)
SELECT session_id, user_id, start_time, end_time, total_events, pages_visited, purchased
FROM m WHERE NOT inserted OR user_id IS NOT NULL
"""

RECONCILE_PRODUCT_HISTORY_SQL = f"""
SELECT coalesce(n.product_id, s.product_id) AS product_id, coalesce(n.window_start, s.window_start) AS window_start,
       coalesce(n.window_type, s.window_type) AS window_type,
       CASE WHEN s.product_id IS NULL THEN 'missing' WHEN n.product_id IS NULL THEN 'unexplained' ELSE 'different' END AS problem,
       n.click_count AS expected_clicks, s.click_count AS stored_clicks
FROM ({ALL_PRODUCT_METRICS_SQL}) n
FULL OUTER JOIN product_window_metrics s
  ON s.product_id = n.product_id AND s.window_start = n.window_start AND s.window_type = n.window_type
WHERE coalesce(n.window_start, s.window_start) >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
  AND coalesce(n.window_start, s.window_start) < TIMESTAMPTZ '2024-03-06 00:00:00+00'
  AND (s.product_id IS NULL OR n.product_id IS NULL
       OR (n.click_count, n.cart_count, n.purchase_count, n.exit_count, n.conversion_rate)
          IS DISTINCT FROM (s.click_count, s.cart_count, s.purchase_count, s.exit_count, s.conversion_rate))
"""
