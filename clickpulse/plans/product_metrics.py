"""Queries over the event table: product records, counters and product windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import audit, product_windows, records
from clickpulse.schemas import TUMBLING_5M
from clickpulse.sources.tables import read_table


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "user_events")


def product_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, add-to-carts and purchases that name a product, once per log position."""
    return records.product_events(_events(spark, base_dir))


def conversion_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add-to-carts and purchases, once per log position."""
    return records.conversion_events(_events(spark, base_dir))


def keyed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records keyed for the product, session and user branches."""
    return records.keyed_events(_events(spark, base_dir))


def deduplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event id, dropping redeliveries and stored copies."""
    return records.deduplicate_events(_events(spark, base_dir))


def event_counts(spark: SparkSession, base_dir: str, include_exits: bool = False) -> DataFrame:
    """Per-product counters over the whole input."""
    return product_windows.event_counts(_events(spark, base_dir), include_exits)


def conversion_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-product purchases per click over the whole input."""
    return product_windows.product_conversion_rates(_events(spark, base_dir))


def tumbling_product_metrics(spark: SparkSession, base_dir: str, time_col: str = "event_time") -> DataFrame:
    """Product counters in epoch-aligned five-minute windows.

    ``time_col="record_time"`` windows by the log's record timestamp instead of
    the client's event time.
    """
    return product_windows.tumbling_windows(_events(spark, base_dir), time_col=time_col)


def tumbling_product_funnel(spark: SparkSession, base_dir: str, time_col: str = "event_time") -> DataFrame:
    """Tumbling product counters that also count exits naming a product."""
    return product_windows.tumbling_windows(_events(spark, base_dir), include_exits=True, window_type=TUMBLING_5M,
                                            time_col=time_col)


def sliding_product_metrics(spark: SparkSession, base_dir: str, time_col: str = "event_time") -> DataFrame:
    """Product counters in record-anchored five-minute sliding windows."""
    return product_windows.sliding_windows(_events(spark, base_dir), time_col=time_col)


def hopping_product_metrics(spark: SparkSession, base_dir: str, time_col: str = "event_time") -> DataFrame:
    """Product counters in five-minute windows starting every minute."""
    return product_windows.hopping_windows(_events(spark, base_dir), time_col=time_col)


def all_product_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tumbling and sliding product rows together, as product history receives them."""
    return product_windows.all_windows(_events(spark, base_dir))


def category_conversion_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clicks, purchases and conversion rate per category and five-minute window, for merchandising reports."""
    return product_windows.category_conversion_rates(_events(spark, base_dir))


def open_carts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products that users put in the cart and have not bought since, for reminders."""
    return records.open_carts(_events(spark, base_dir))


def late_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product events a tumbling stream with one minute of grace would drop."""
    return audit.late_events(_events(spark, base_dir))


# Reference SQL (DuckDB) for the queries above. Columns that hold the time of
# computation are left out, since they are not fixed.

PRODUCT_EVENTS_SQL = """
SELECT DISTINCT log_partition, log_offset, event_id, user_id, session_id, event_type, product_id, event_time
FROM user_events
WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')
"""

CONVERSION_EVENTS_SQL = """
SELECT DISTINCT log_partition, log_offset, event_id, user_id, session_id, event_type, product_id, price, event_time
FROM user_events
WHERE event_type IN ('ADD_TO_CART', 'PURCHASE')
"""

KEYED_EVENTS_SQL = """
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, event_id, event_time, event_type, product_id, session_id, user_id
  FROM user_events)
SELECT 'product' AS branch, CAST(product_id AS VARCHAR) AS key, log_partition, log_offset, event_id, event_time
FROM r WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')
UNION ALL
SELECT 'session', session_id, log_partition, log_offset, event_id, event_time FROM r WHERE session_id IS NOT NULL
UNION ALL
SELECT 'user', CAST(user_id AS VARCHAR), log_partition, log_offset, event_id, event_time FROM r WHERE user_id IS NOT NULL
"""

DEDUPLICATE_EVENTS_SQL = """
SELECT event_id, user_id, session_id, event_type, product_id, category_id, price, metadata, event_time, source_ip,
       log_partition, log_offset, record_time
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY log_partition, log_offset) AS rn FROM user_events)
WHERE rn = 1
"""

_RATE = "CAST(CASE WHEN {c} > 0 THEN ((20000 * {p} + {c}) // (2 * {c})) * 0.0001 ELSE 0 END AS DECIMAL(23,4))"

CATEGORY_CONVERSION_RATES_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, category_id, event_type, epoch_us(event_time) // 300000000 * 300000000 AS ws
  FROM user_events
  WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND event_type IN ('CLICK', 'PURCHASE')),
c AS (
  SELECT category_id, ws, count(*) FILTER (WHERE event_type = 'CLICK') AS click_count,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchase_count
  FROM r GROUP BY 1, 2)
SELECT category_id, make_timestamp(ws)::TIMESTAMPTZ AS window_start,
       make_timestamp(ws + 300000000)::TIMESTAMPTZ AS window_end, click_count, purchase_count,
       {_RATE.format(c="click_count", p="purchase_count")} AS conversion_rate
FROM c
"""

OPEN_CARTS_SQL = f"""
WITH e AS (SELECT * FROM ({DEDUPLICATE_EVENTS_SQL}) WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id, count(*) AS add_count, min(event_time) AS first_added_at, max(event_time) AS last_added_at
FROM e AS a
WHERE event_type = 'ADD_TO_CART' AND NOT EXISTS (
  SELECT 1 FROM e AS p WHERE p.event_type = 'PURCHASE' AND p.user_id = a.user_id AND p.product_id = a.product_id
    AND p.event_time >= a.event_time)
GROUP BY user_id, product_id
"""

EVENT_COUNTS_SQL = """
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, product_id, event_type FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE'))
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'CLICK') AS click_count,
       count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS cart_count,
       count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchase_count,
       CAST(0 AS BIGINT) AS exit_count,
       count(*) AS total_events
FROM r GROUP BY product_id
"""

CONVERSION_RATE_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, product_id, event_type FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')),
c AS (
  SELECT product_id,
         count(*) FILTER (WHERE event_type = 'CLICK') AS click_count,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchase_count
  FROM r GROUP BY product_id)
SELECT product_id, click_count, purchase_count, {_RATE.format(p='purchase_count', c='click_count')} AS conversion_rate
FROM c
"""


def _tumbling_sql(types: str, exit_count: str, label: str) -> str:
    return f"""
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, product_id, event_type, event_time FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ({types})),
w AS (
  SELECT product_id, epoch_us(event_time) // 300000000 * 300000000 AS ws,
         count(*) FILTER (WHERE event_type = 'CLICK') AS click_count,
         count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS cart_count,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchase_count,
         {exit_count} AS exit_count
  FROM r GROUP BY 1, 2)
SELECT product_id, '{label}' AS window_type,
       make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 300000000)::TIMESTAMPTZ AS window_end,
       click_count, cart_count, purchase_count, exit_count,
       {_RATE.format(p='purchase_count', c='click_count')} AS conversion_rate
FROM w
"""


TUMBLING_PRODUCT_METRICS_SQL = _tumbling_sql("'CLICK', 'ADD_TO_CART', 'PURCHASE'", "CAST(0 AS BIGINT)", "TUMBLING_5M")

TUMBLING_PRODUCT_FUNNEL_SQL = _tumbling_sql(
    "'CLICK', 'ADD_TO_CART', 'PURCHASE', 'EXIT'", "count(*) FILTER (WHERE event_type = 'EXIT')", "TUMBLING_5M")

HOPPING_PRODUCT_METRICS_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, product_id, event_type, event_time FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')),
x AS (
  SELECT product_id, event_type, epoch_us(event_time) // 60000000 * 60000000 - k * 60000000 AS ws
  FROM r, range(0, 5) AS t(k)),
w AS (
  SELECT product_id, ws,
         count(*) FILTER (WHERE event_type = 'CLICK') AS click_count,
         count(*) FILTER (WHERE event_type = 'ADD_TO_CART') AS cart_count,
         count(*) FILTER (WHERE event_type = 'PURCHASE') AS purchase_count
  FROM x GROUP BY 1, 2)
SELECT product_id, 'HOPPING_5M_1M' AS window_type,
       make_timestamp(ws)::TIMESTAMPTZ AS window_start, make_timestamp(ws + 300000000)::TIMESTAMPTZ AS window_end,
       click_count, cart_count, purchase_count, CAST(0 AS BIGINT) AS exit_count,
       {_RATE.format(p='purchase_count', c='click_count')} AS conversion_rate
FROM w
"""

# Sliding windows written from their definition: every record end t and every
# candidate right-hand end t + d + 1, joined to the records inside [e - d, e].
SLIDING_PRODUCT_METRICS_SQL = f"""
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, product_id, event_type, epoch_ms(event_time) AS t FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')),
ends AS (
  SELECT product_id, t AS e FROM r UNION SELECT product_id, t + 300001 AS e FROM r),
w AS (
  SELECT ends.product_id, ends.e,
         count(*) FILTER (WHERE r.event_type = 'CLICK') AS click_count,
         count(*) FILTER (WHERE r.event_type = 'ADD_TO_CART') AS cart_count,
         count(*) FILTER (WHERE r.event_type = 'PURCHASE') AS purchase_count
  FROM ends JOIN r ON r.product_id = ends.product_id AND r.t BETWEEN ends.e - 300000 AND ends.e
  GROUP BY 1, 2)
SELECT product_id, 'HOPPING_1M' AS window_type,
       make_timestamp((e - 300000) * 1000)::TIMESTAMPTZ AS window_start, make_timestamp(e * 1000)::TIMESTAMPTZ AS window_end,
       click_count, cart_count, purchase_count, CAST(0 AS BIGINT) AS exit_count,
       {_RATE.format(p='purchase_count', c='click_count')} AS conversion_rate
FROM w
"""

ALL_PRODUCT_METRICS_SQL = f"({TUMBLING_PRODUCT_METRICS_SQL}) UNION ALL ({SLIDING_PRODUCT_METRICS_SQL})"

LATE_EVENTS_SQL = """
WITH r AS (
  SELECT DISTINCT log_partition, log_offset, event_id, product_id, event_time FROM user_events
  WHERE product_id IS NOT NULL AND event_type IN ('CLICK', 'ADD_TO_CART', 'PURCHASE')),
s AS (
  SELECT *, max(event_time) OVER (PARTITION BY log_partition ORDER BY log_offset
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stream_time,
         epoch_us(event_time) // 300000000 * 300000000 AS ws
  FROM r)
SELECT log_partition, log_offset, event_id, product_id, event_time, make_timestamp(ws)::TIMESTAMPTZ AS window_start, stream_time
FROM s WHERE epoch_us(stream_time) >= ws + 360000000
"""
