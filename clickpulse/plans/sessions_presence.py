"""Queries for sessions and user presence over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import presence, related, sessions
from clickpulse.session import job_dir
from clickpulse.sinks.store import MetricStore
from clickpulse.sources.tables import read_table

# Reference instant for presence queries when none is given.
DEFAULT_AS_OF = "2024-03-05T12:00:00Z"


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_events")


def session_metrics(spark: SparkSession, base_dir: str, time_col: str = "event_time") -> DataFrame:
    """Sessions per session id, split at idle gaps over ten minutes."""
    return sessions.session_windows(_events(spark, base_dir), time_col=time_col)


def latest_session_metrics(spark: SparkSession, base_dir: str, run_id: str | None = None) -> DataFrame:
    """The stored view of the latest session window per session id, after writing the event table's sessions."""
    store = MetricStore(job_dir(spark, "latest_session_metrics", run_id))
    windows = session_metrics(spark, base_dir)
    store.update_view("latest_session_metrics", windows)
    return store.read_view(spark, "latest_session_metrics").select(*windows.columns)


def session_step_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many sessions reached a click, then an add-to-cart, then a purchase."""
    return sessions.session_step_funnel(_events(spark, base_dir))


def related_products(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each product, the n products that most often share its sessions."""
    return related.related_products(_events(spark, base_dir), n)


def active_users(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, ttl_seconds: int = 1800) -> DataFrame:
    """Users active at ``as_of``."""
    return presence.active_users(_events(spark, base_dir), as_of, ttl_seconds)


def user_activations(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, ttl_seconds: int = 1800) -> DataFrame:
    """Per user, how often the user became active up to ``as_of``."""
    return presence.user_activations(_events(spark, base_dir), as_of, ttl_seconds)


def user_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many come back on each later day."""
    return presence.user_retention(_events(spark, base_dir))


def active_user_count(spark: SparkSession, base_dir: str, as_of: str = DEFAULT_AS_OF, ttl_seconds: int = 1800,
                      mode: str = "active") -> DataFrame:
    """The dashboard's single active-user number."""
    return presence.active_user_count(_events(spark, base_dir), as_of, ttl_seconds, mode)


def active_users_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per thirty-minute window, every five minutes."""
    return presence.active_users_series(_events(spark, base_dir))


def active_users_series_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active-user series from mergeable distinct-count sketches."""
    return presence.active_users_series_approx(_events(spark, base_dir))


SESSION_METRICS_SQL = """
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, session_id, user_id, event_type, epoch_us(event_time) AS t
  FROM user_events WHERE session_id IS NOT NULL),
i AS (
  SELECT session_id, t, count(*) AS n, bool_or(event_type IS NOT DISTINCT FROM 'PURCHASE') AS purchase,
         min(user_id) AS user_id
  FROM r GROUP BY 1, 2),
g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY session_id ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY session_id ORDER BY t) > 600000000 THEN 1 ELSE 0 END AS is_start
  FROM i),
s AS (
  SELECT *, sum(is_start) OVER (PARTITION BY session_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS seq FROM g)
SELECT session_id, arg_min(user_id, t) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       make_timestamp(min(t))::TIMESTAMPTZ AS window_start, make_timestamp(max(t))::TIMESTAMPTZ AS window_end,
       sum(n)::BIGINT AS total_events, bool_or(purchase) AS has_purchase
FROM s GROUP BY session_id, seq
"""

SESSION_STEP_FUNNEL_SQL = f"""
WITH s AS ({SESSION_METRICS_SQL}),
c AS (
  SELECT s.session_id, s.window_start, s.window_end, min(e.event_time) FILTER (WHERE e.event_type = 'CLICK') AS click
  FROM s JOIN user_events e ON e.session_id = s.session_id AND e.event_time BETWEEN s.window_start AND s.window_end
  GROUP BY ALL),
a AS (
  SELECT c.session_id, c.window_start, c.window_end, c.click, min(e.event_time) AS cart
  FROM c LEFT JOIN user_events e ON e.session_id = c.session_id AND e.event_type = 'ADD_TO_CART'
    AND e.event_time BETWEEN c.click AND c.window_end
  GROUP BY ALL),
p AS (
  SELECT a.session_id, a.window_start, a.click, a.cart, min(e.event_time) AS purchase
  FROM a LEFT JOIN user_events e ON e.session_id = a.session_id AND e.event_type = 'PURCHASE'
    AND e.event_time BETWEEN a.cart AND a.window_end
  GROUP BY ALL)
SELECT CAST(window_start AT TIME ZONE 'UTC' AS DATE) AS session_date, count(*) AS sessions, count(click) AS clicked,
       count(cart) AS carted, count(purchase) AS purchased
FROM p GROUP BY 1
"""

RELATED_PRODUCTS_SQL = f"""
WITH s AS ({SESSION_METRICS_SQL}),
h AS (
  SELECT DISTINCT s.session_id, s.window_start, e.product_id
  FROM s JOIN user_events e ON e.session_id = s.session_id AND e.event_time BETWEEN s.window_start AND s.window_end
  WHERE e.product_id IS NOT NULL AND e.event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')),
n AS (SELECT product_id, count(*) AS sessions FROM h GROUP BY 1),
p AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS common_sessions
  FROM h a JOIN h b ON a.session_id = b.session_id AND a.window_start = b.window_start AND a.product_id <> b.product_id
  GROUP BY ALL),
r AS (
  SELECT p.*, common_sessions / (a.sessions + b.sessions - common_sessions)::DOUBLE AS similarity
  FROM p JOIN n a ON a.product_id = p.product_id JOIN n b ON b.product_id = p.related_product_id)
SELECT product_id, related_product_id, common_sessions, similarity,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, common_sessions DESC, related_product_id) AS rank
FROM r QUALIFY rank <= 10
"""

LATEST_SESSION_METRICS_SQL = f"""
SELECT session_id, user_id, window_start, window_end, total_events, has_purchase
FROM (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY window_start DESC) AS rn
      FROM ({SESSION_METRICS_SQL}))
WHERE rn = 1
"""

ACTIVE_USERS_SQL = """
SELECT user_id, max(event_time) AS last_seen FROM user_events
WHERE user_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-03-05 12:00:00+00'
GROUP BY user_id
HAVING TIMESTAMPTZ '2024-03-05 12:00:00+00' - max(event_time) < INTERVAL 30 MINUTE
"""

USER_ACTIVATIONS_SQL = """
WITH i AS (
  SELECT DISTINCT user_id, epoch_us(event_time) AS t FROM user_events
  WHERE user_id IS NOT NULL AND event_time <= TIMESTAMPTZ '2024-03-05 12:00:00+00'),
p AS (SELECT user_id, t, lag(t) OVER (PARTITION BY user_id ORDER BY t) AS prev FROM i)
SELECT user_id, count(*) FILTER (WHERE prev IS NULL OR t - prev >= 1800000000) AS activations
FROM p GROUP BY user_id
"""

ACTIVE_USER_COUNT_SQL = f"SELECT count(*) AS active_users FROM ({ACTIVE_USERS_SQL})"

ACTIVE_USERS_SERIES_SQL = """
WITH x AS (
  SELECT DISTINCT epoch_us(event_time) // 300000000 * 300000000 - k * 300000000 AS ws, user_id
  FROM user_events, range(0, 6) AS t(k) WHERE user_id IS NOT NULL)
SELECT make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 1800000000)::TIMESTAMPTZ AS window_end,
       count(*) AS active_users
FROM x GROUP BY ws
"""

USER_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT user_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS d FROM user_events WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(d) AS first_date FROM days GROUP BY user_id),
counts AS (
  SELECT first_date, CAST(d - first_date AS INTEGER) AS days_later, count(*) AS users
  FROM days JOIN firsts USING (user_id) GROUP BY ALL)
SELECT c.first_date, c.days_later, c.users, c.users / z.users AS share
FROM counts c JOIN counts z ON z.first_date = c.first_date AND z.days_later = 0
"""
