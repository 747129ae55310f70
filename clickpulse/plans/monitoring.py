"""Operational dashboard queries: event rates, type mix, funnel and write-log panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickpulse.operators import monitoring
from clickpulse.functions.timecols import utc_date
from clickpulse.session import job_dir
from clickpulse.sinks.tables import overwrite_partitions
from clickpulse.sources.tables import read_table


def _write_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "metric_write_log")


def events_per_second(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published and failed events per second, per minute."""
    return monitoring.events_per_second(read_table(spark, base_dir, "user_events"),
                                        read_table(spark, base_dir, "dead_letter_log"))


def event_type_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and share of records per event type."""
    return monitoring.event_type_distribution(read_table(spark, base_dir, "user_events"))


def conversion_funnel(spark: SparkSession, base_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Totals of the four funnel steps."""
    return monitoring.conversion_funnel(read_table(spark, base_dir, "user_events"), start, end)


def windows_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total product-metric writes."""
    return monitoring.windows_processed(_write_log(spark, base_dir))


def sessions_processed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total session-metric writes."""
    return monitoring.sessions_processed(_write_log(spark, base_dir))


def window_rate_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product-metric writes per second per window type."""
    return monitoring.window_rate_by_type(_write_log(spark, base_dir))


def write_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact p50 and p99 write time per window type and two minutes."""
    return monitoring.write_duration_quantiles(_write_log(spark, base_dir))


def write_duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate p50 and p99 write time per window type and two minutes."""
    return monitoring.write_duration_quantiles_approx(_write_log(spark, base_dir))


def write_duration_summary(spark: SparkSession, base_dir: str, start: str = "2024-03-04T00:00:00Z",
                           end: str = "2024-03-06T00:00:00Z", run_id: str | None = None) -> DataFrame:
    """Approximate p50 and p99 write time per window type over any range of minutes, from stored sketches."""
    path = f"{job_dir(spark, 'write_durations', run_id)}/sketches"
    sketches = monitoring.duration_sketches(_write_log(spark, base_dir)).withColumn("date", utc_date("minute"))
    overwrite_partitions(sketches, path, ["date"])
    return monitoring.duration_quantiles(spark.read.schema(sketches.schema).parquet(path), start, end)


def serving_failure_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failed latest-value writes per second, per minute."""
    return monitoring.serving_failure_rate(_write_log(spark, base_dir))


EVENTS_PER_SECOND_SQL = """
WITH x AS (
  SELECT record_time, 'published' AS status FROM (SELECT DISTINCT log_partition, log_offset, record_time FROM user_events)
  UNION ALL SELECT record_time, 'failed' FROM dead_letter_log)
SELECT make_timestamp(epoch_us(record_time) // 60000000 * 60000000)::TIMESTAMPTZ AS window_start, status,
       count(*) AS events, count(*) / 60.0 AS events_per_second
FROM x GROUP BY 1, 2
"""

EVENT_TYPE_DISTRIBUTION_SQL = """
WITH c AS (SELECT event_type, count(*) AS event_count
           FROM (SELECT DISTINCT log_partition, log_offset, event_type FROM user_events) GROUP BY event_type)
SELECT event_type, event_count, event_count / sum(event_count) OVER () AS share FROM c
"""

CONVERSION_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT log_partition, log_offset, event_type FROM user_events),
s AS (SELECT * FROM (VALUES (1, 'CLICK'), (2, 'ADD_TO_CART'), (3, 'PURCHASE'), (4, 'EXIT')) AS v(step, event_type))
SELECT s.step, s.event_type, count(r.event_type) AS event_count
FROM s LEFT JOIN r ON r.event_type = s.event_type GROUP BY s.step, s.event_type
"""

WINDOWS_PROCESSED_SQL = """
SELECT CAST(coalesce(sum(row_count), 0) AS BIGINT) AS windows_processed FROM metric_write_log WHERE kind = 'product'
"""

SESSIONS_PROCESSED_SQL = """
SELECT CAST(coalesce(sum(row_count), 0) AS BIGINT) AS sessions_processed FROM metric_write_log WHERE kind = 'session'
"""

WINDOW_RATE_BY_TYPE_SQL = """
SELECT make_timestamp(epoch_us(written_at) // 60000000 * 60000000)::TIMESTAMPTZ AS window_start, window_type,
       sum(row_count)::BIGINT AS rows_written, sum(row_count) / 60.0 AS writes_per_second
FROM metric_write_log WHERE kind = 'product' GROUP BY 1, 2
"""

WRITE_DURATION_QUANTILES_SQL = """
SELECT make_timestamp(epoch_us(written_at) // 120000000 * 120000000)::TIMESTAMPTZ AS window_start, window_type,
       count(*) AS writes, quantile_cont(duration_s, 0.5) AS p50, quantile_cont(duration_s, 0.99) AS p99
FROM metric_write_log GROUP BY 1, 2
"""

SERVING_FAILURE_RATE_SQL = """
SELECT make_timestamp(epoch_us(written_at) // 60000000 * 60000000)::TIMESTAMPTZ AS window_start,
       sum(row_count)::BIGINT AS failed_rows, sum(row_count) / 60.0 AS failures_per_second
FROM metric_write_log WHERE NOT serving_ok GROUP BY 1
"""
