"""Per-product event counters over the whole input and over time windows.

All window kinds count the same records (``product_events``) and produce the
same metric row. Tumbling and hopping windows are a grouped aggregate with
map-side partial aggregation, so a hot product only ever ships one partial row
per window and task. Sliding windows are running sums of +1/-1 deltas, split
into time chunks so that one product's history never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.functions.metrics import conversion_rate
from clickpulse.functions.timecols import MICROS, add_seconds, epoch_millis, floor_div, floor_time
from clickpulse.operators.records import LOG_POSITION, product_events
from clickpulse.schemas import (
    HOP_SECONDS, HOPPING_5M_1M, PRODUCT_METRIC_COLUMNS, SLIDING_LABEL, TUMBLING_5M, WINDOW_SECONDS,
)


def _type_counts(type_col: str = "event_type", include_exits: bool = False) -> list[Column]:
    t = F.col(type_col)
    counts = [
        F.count_if(t == "CLICK").alias("click_count"),
        F.count_if(t == "ADD_TO_CART").alias("cart_count"),
        F.count_if(t == "PURCHASE").alias("purchase_count"),
    ]
    exits = F.count_if(t == "EXIT") if include_exits else F.lit(0).cast("long")
    return counts + [exits.alias("exit_count")]


def metric_rows(windows: DataFrame, window_type: str, size_seconds: int | None = None) -> DataFrame:
    """Shape windowed counters into the product metric row.

    ``windows`` has product_id, window_start, the four counts, and window_end
    unless ``size_seconds`` gives it.
    """
    end = add_seconds("window_start", size_seconds) if size_seconds is not None else F.col("window_end")
    return windows.select(
        "product_id",
        F.lit(window_type).alias("window_type"),
        "window_start",
        end.alias("window_end"),
        "click_count",
        "cart_count",
        "purchase_count",
        "exit_count",
        conversion_rate("purchase_count", "click_count").alias("conversion_rate"),
        F.current_timestamp().alias("computed_at"),
    )


def event_counts(events: DataFrame, include_exits: bool = False) -> DataFrame:
    """Clicks, carts, purchases and (optionally) exits per product over the whole input."""
    pe = product_events(events, include_exits, columns=(*LOG_POSITION, "product_id", "event_type"))
    return (
        pe.groupBy("product_id").agg(*_type_counts(include_exits=include_exits))
        .withColumn("total_events", F.col("click_count") + F.col("cart_count") + F.col("purchase_count") + F.col("exit_count"))
    )


def product_conversion_rates(events: DataFrame) -> DataFrame:
    """Purchases per click for each product over the whole input."""
    counts = event_counts(events)
    return counts.select(
        "product_id", "click_count", "purchase_count",
        conversion_rate("purchase_count", "click_count").alias("conversion_rate"),
    )


def tumbling_windows(events: DataFrame, size_seconds: int = WINDOW_SECONDS, include_exits: bool = False,
                     window_type: str = TUMBLING_5M, time_col: str = "event_time") -> DataFrame:
    """Counts per product in epoch-aligned windows [start, start + size)."""
    pe = product_events(events, include_exits, columns=(*LOG_POSITION, "product_id", "event_type", time_col))
    grouped = (
        pe.groupBy("product_id", floor_time(time_col, size_seconds).alias("window_start"))
        .agg(*_type_counts(include_exits=include_exits))
    )
    return metric_rows(grouped, window_type, size_seconds)


def tumbling_windows_of(counts: DataFrame, size_seconds: int = WINDOW_SECONDS, window_type: str = TUMBLING_5M) -> DataFrame:
    """The windows of ``tumbling_windows``, without exits, from rows (product_id, t, c, a, p), see ``moments``."""
    grouped = counts.groupBy("product_id", floor_time(F.timestamp_millis("t"), size_seconds).alias("window_start")).agg(
        F.sum("c").alias("click_count"), F.sum("a").alias("cart_count"), F.sum("p").alias("purchase_count"),
        F.lit(0).cast("long").alias("exit_count"))
    return metric_rows(grouped, window_type, size_seconds)


def category_conversion_rates(events: DataFrame, size_seconds: int = WINDOW_SECONDS,
                              time_col: str = "event_time") -> DataFrame:
    """Clicks, purchases and purchases per click for each category in windows [start, start + size).

    Counts product events that name a category, each in its own category.
    """
    named = events.where(F.col("category_id").isNotNull() & F.col("event_type").isin("CLICK", "PURCHASE"))
    pe = product_events(named, columns=(*LOG_POSITION, "category_id", "event_type", time_col))
    counts = pe.groupBy("category_id", floor_time(time_col, size_seconds).alias("window_start")).agg(
        F.count_if(F.col("event_type") == "CLICK").alias("click_count"),
        F.count_if(F.col("event_type") == "PURCHASE").alias("purchase_count"))
    return counts.select(
        "category_id", "window_start", add_seconds("window_start", size_seconds).alias("window_end"), "click_count",
        "purchase_count", conversion_rate("purchase_count", "click_count").alias("conversion_rate"))


def hopping_windows(events: DataFrame, size_seconds: int = WINDOW_SECONDS, hop_seconds: int = HOP_SECONDS,
                    window_type: str = HOPPING_5M_1M, time_col: str = "event_time") -> DataFrame:
    """Counts per product in windows [start, start + size) that start every ``hop``.

    Records are counted per pane of one hop first. Only the panes are then
    copied into the size/hop windows that hold them and added up.
    """
    if size_seconds % hop_seconds:
        raise ValueError("window size must be a whole number of hops")
    per_pane = size_seconds // hop_seconds
    pe = product_events(events, columns=(*LOG_POSITION, "product_id", "event_type", time_col))
    panes = pe.groupBy("product_id", floor_time(time_col, hop_seconds).alias("_pane")).agg(*_type_counts())
    counts = ["click_count", "cart_count", "purchase_count", "exit_count"]
    copied = panes.select("product_id", "_pane", *counts, F.explode(F.sequence(F.lit(0), F.lit(per_pane - 1))).alias("_k"))
    start = F.timestamp_micros(F.unix_micros("_pane") - F.col("_k").cast("long") * (hop_seconds * MICROS))
    grouped = copied.groupBy("product_id", start.alias("window_start")).agg(*[F.sum(c).alias(c) for c in counts])
    return metric_rows(grouped, window_type, size_seconds)


def sliding_windows(events: DataFrame, size_seconds: int = WINDOW_SECONDS, chunk_seconds: int = 3600,
                    window_type: str = SLIDING_LABEL, time_col: str = "event_time") -> DataFrame:
    """Record-anchored sliding windows per product, both bounds inclusive, in whole ms.

    With size d, each record at t defines the window [t - d, t], and [t + 1, t + 1 + d]
    when some record of the product falls in it; equal windows are one window.
    Every window end is a point where the count changes: +1 at t, -1 at t + d + 1.
    A running sum of those deltas by end time gives each window's counts, and
    ends whose total is zero are the right-hand windows that hold no record.

    The running sum is partitioned by (product, time chunk) so that a hot product
    spreads over many tasks. A record whose -1 falls in the chunk after its +1
    also adds a carry-in row at the head of that chunk. Deltas are summed per
    (product, chunk, position) first, which bounds a chunk's rows by its length
    in milliseconds, not by the number of events.
    """
    pe = product_events(events, columns=(*LOG_POSITION, "product_id", "event_type", time_col))
    return sliding_windows_of(moments(pe, time_col), size_seconds, chunk_seconds, window_type)


def moments(product_rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Each row as its product, its time in whole ms (t) and its clicks, carts and purchases (c, a, p)."""
    kinds = {"c": "CLICK", "a": "ADD_TO_CART", "p": "PURCHASE"}
    return product_rows.select("product_id", epoch_millis(time_col).alias("t"),
                               *[(F.col("event_type") == kind).cast("long").alias(name) for name, kind in kinds.items()])


def sliding_windows_of(counts: DataFrame, size_seconds: int = WINDOW_SECONDS, chunk_seconds: int = 3600,
                       window_type: str = SLIDING_LABEL) -> DataFrame:
    """The windows of ``sliding_windows`` from rows (product_id, t, c, a, p), see ``moments``."""
    d = size_seconds * 1000
    chunk = max(chunk_seconds * 1000, d + 1)
    t = F.col("t")
    out_ms = t + F.lit(d + 1)
    in_chunk = floor_div(t, chunk)
    out_chunk = floor_div(out_ms, chunk)

    def delta(pos: Column, chunk_col: Column, sign: int, carry: bool) -> Column:
        return F.struct(pos.alias("pos"), chunk_col.alias("chunk"), F.lit(sign).alias("sign"), F.lit(carry).alias("carry"))

    deltas = F.array(
        delta(t, in_chunk, 1, False),
        delta(out_ms, out_chunk, -1, False),
        F.when(in_chunk != out_chunk, delta(out_chunk * F.lit(chunk) - F.lit(1), out_chunk, 1, True)),
    )
    exploded = (
        counts.select("product_id", "c", "a", "p", F.explode(deltas).alias("d"))
        .where(F.col("d").isNotNull())
        .select("product_id", "c", "a", "p", "d.*")
    )
    sign = F.col("sign")
    summed = exploded.groupBy("product_id", "chunk", "pos", "carry").agg(
        F.sum(sign * F.col("c")).alias("dc"), F.sum(sign * F.col("a")).alias("da"), F.sum(sign * F.col("p")).alias("dp"),
    )
    w = Window.partitionBy("product_id", "chunk").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = summed.select(
        "product_id", "pos", "carry",
        F.sum("dc").over(w).alias("click_count"),
        F.sum("da").over(w).alias("cart_count"),
        F.sum("dp").over(w).alias("purchase_count"),
    )
    windows = running.where(
        ~F.col("carry") & ((F.col("click_count") + F.col("cart_count") + F.col("purchase_count")) > 0)
    ).select(
        "product_id",
        F.timestamp_millis(F.col("pos") - F.lit(d)).alias("window_start"),
        F.timestamp_millis(F.col("pos")).alias("window_end"),
        F.col("click_count").cast("long").alias("click_count"),
        F.col("cart_count").cast("long").alias("cart_count"),
        F.col("purchase_count").cast("long").alias("purchase_count"),
        F.lit(0).cast("long").alias("exit_count"),
    )
    return metric_rows(windows, window_type)


def all_windows(events: DataFrame) -> DataFrame:
    """Tumbling then sliding metric rows, as the product history receives them."""
    return tumbling_windows(events).unionByName(sliding_windows(events)).select(*PRODUCT_METRIC_COLUMNS)
