"""Reads over stored product and session history.

Filters on product, window type and time are plain predicates, so they reach
the parquet scan and prune partitions of a table partitioned by type and date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.functions.timecols import ts_lit

COUNTS = ["click_count", "cart_count", "purchase_count", "exit_count"]


def _time(value: str | dt.datetime | Column) -> Column:
    return value if isinstance(value, Column) else ts_lit(value)


def metrics_response(stored: DataFrame) -> DataFrame:
    """The read form of stored product history: null counts as 0, rate kept as is."""
    return stored.select(
        "product_id", "window_type", "window_start", "window_end",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in COUNTS],
        "conversion_rate",
    )


def product_history(stored: DataFrame, product_id: int, window_type: str,
                    start: str | dt.datetime, end: str | dt.datetime) -> DataFrame:
    """One product's windows of one type with start <= window_start <= end, oldest first."""
    if start is None or end is None:
        raise ValueError("both ends of the range are required")
    rows = stored.where(
        (F.col("product_id") == F.lit(product_id)) & (F.col("window_type") == F.lit(window_type))
        & (F.col("window_start") >= _time(start)) & (F.col("window_start") <= _time(end)))
    return metrics_response(rows).orderBy("window_start")


def _page(rows: DataFrame, order: list[Column], page: int, size: int, max_size: int | None = None) -> DataFrame:
    if size < 1 or (max_size is not None and size > max_size):
        raise ValueError(f"page size must be between 1 and {max_size or 'any'}")
    if page < 0:
        raise ValueError("page must be at least 0")
    cut = rows.orderBy(*order).offset(page * size).limit(size) if page else rows.orderBy(*order).limit(size)
    pos = (F.row_number().over(Window.orderBy(*order)) + F.lit(page * size)).cast("int")
    return cut.select(pos.alias("pos"), *rows.columns)


def latest_product_windows(stored: DataFrame, product_id: int, window_type: str, page: int = 0, size: int = 20) -> DataFrame:
    """One page of a product's stored windows of one type, newest first."""
    rows = stored.where((F.col("product_id") == F.lit(product_id)) & (F.col("window_type") == F.lit(window_type)))
    return _page(rows, [F.col("window_start").desc()], page, size)


def top_clicked_since(stored: DataFrame, window_type: str, since: str | dt.datetime | Column, n: int = 10) -> DataFrame:
    """The n stored rows of one type with the most clicks since a time; a product may repeat.

    Null click counts sort first, as the store treats them as largest; ties go
    by product id, then window start, so the cut is deterministic.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    rows = stored.where((F.col("window_type") == F.lit(window_type)) & (F.col("window_start") >= _time(since)))
    order = [F.col("click_count").desc_nulls_first(), F.col("product_id").asc(), F.col("window_start").asc()]
    return _ranked_response(rows.orderBy(*order).limit(n), order)


def _ranked_response(top: DataFrame, order: list[Column]) -> DataFrame:
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "product_id", "window_type", "window_start", "window_end",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in COUNTS],
        "conversion_rate",
    )


def sessions_by_user(stored: DataFrame, user_id: int) -> DataFrame:
    """All stored sessions of one user, in no particular order."""
    return stored.where(F.col("user_id") == F.lit(user_id))


def recent_sessions(stored: DataFrame, since: str | dt.datetime, page: int = 0, size: int = 20) -> DataFrame:
    """One page of stored sessions started at or after ``since``, newest first."""
    rows = stored.where(F.col("start_time") >= _time(since))
    return _page(rows, [F.col("start_time").desc(), F.col("session_id").asc()], page, size, max_size=100)


def purchase_sessions_since(stored: DataFrame, since: str | dt.datetime) -> DataFrame:
    """Number of stored sessions with a purchase that started at or after ``since``."""
    return stored.where((F.col("purchased") == F.lit(True)) & (F.col("start_time") >= _time(since))).agg(
        F.count("*").alias("purchase_sessions"))
