"""Table schemas and the fixed vocabularies of the clickstream."""

from __future__ import annotations

from pyspark.sql import types as T

# The six event types, in their canonical upper-case spelling.
EVENT_TYPES = ("CLICK", "ADD_TO_CART", "PURCHASE", "EXIT", "PAGE_VIEW", "SEARCH")
# Event types that product metrics count.
PRODUCT_EVENT_TYPES = ("CLICK", "ADD_TO_CART", "PURCHASE")
# Event types that carry revenue.
CONVERSION_EVENT_TYPES = ("ADD_TO_CART", "PURCHASE")
# The funnel steps, in order.
FUNNEL_STEPS = ("CLICK", "ADD_TO_CART", "PURCHASE", "EXIT")

# Window-type labels stored with product metrics. The record-anchored sliding
# window keeps the label the history table already uses for it.
TUMBLING_5M = "TUMBLING_5M"
SLIDING_LABEL = "HOPPING_1M"
HOPPING_5M_1M = "HOPPING_5M_1M"

# Default window geometry, gap, grace and presence period, in seconds.
WINDOW_SECONDS = 300
HOP_SECONDS = 60
SESSION_GAP_SECONDS = 600
GRACE_SECONDS = 60
ACTIVE_TTL_SECONDS = 1800

RATE_TYPE = T.DecimalType(23, 4)

USER_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("metadata", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_time", T.TimestampType()),
])

EVENT_LOG = T.StructType([
    T.StructField("log_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

INGEST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

DEAD_LETTER_LOG = T.StructType([
    T.StructField("log_offset", T.LongType()),
    T.StructField("record_key", T.StringType()),
    T.StructField("record_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

PRODUCT_WINDOW_METRICS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window_type", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("cart_count", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("exit_count", T.LongType()),
    T.StructField("conversion_rate", RATE_TYPE),
    T.StructField("created_at", T.TimestampType()),
])

SESSION_METRICS = T.StructType([
    T.StructField("session_id", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("total_events", T.IntegerType()),
    T.StructField("pages_visited", T.IntegerType()),
    T.StructField("purchased", T.BooleanType()),
])

METRIC_WRITE_LOG = T.StructType([
    T.StructField("written_at", T.TimestampType()),
    T.StructField("kind", T.StringType()),
    T.StructField("window_type", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("serving_ok", T.BooleanType()),
])

TABLES = {
    "user_events": USER_EVENTS,
    "event_log": EVENT_LOG,
    "ingest_requests": INGEST_REQUESTS,
    "dead_letter_log": DEAD_LETTER_LOG,
    "product_window_metrics": PRODUCT_WINDOW_METRICS,
    "session_metrics": SESSION_METRICS,
    "metric_write_log": METRIC_WRITE_LOG,
}

# Columns of a computed product metric row, in output order.
PRODUCT_METRIC_COLUMNS = (
    "product_id", "window_type", "window_start", "window_end", "click_count", "cart_count",
    "purchase_count", "exit_count", "conversion_rate", "computed_at",
)
# Columns of a computed session row, in output order.
SESSION_ROW_COLUMNS = ("session_id", "user_id", "window_start", "window_end", "total_events", "has_purchase")
