"""Products that share sessions, most similar first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.functions.timecols import floor_div, MICROS
from clickpulse.operators.records import is_product_event
from clickpulse.operators.sessions import number_sessions, session_slices
from clickpulse.schemas import SESSION_GAP_SECONDS

SESSION = ["session_id", "session_no"]


def session_products(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The distinct products of each session (session_id, session_no)."""
    rows = events.where(F.col("session_id").isNotNull())
    numbered = number_sessions(session_slices(rows.select("session_id", "event_time"), [], gap_seconds, gap_seconds, "event_time"), gap_seconds)
    in_slice = floor_div(F.unix_micros("event_time"), gap_seconds * MICROS).alias("slice")
    products = rows.where(is_product_event()).select("session_id", in_slice, "product_id").distinct()
    return products.join(numbered.select("session_id", "slice", "session_no"), ["session_id", "slice"]).select(*SESSION, "product_id").distinct()


def _common(held: DataFrame, keys: list[str]) -> DataFrame:
    """For each two ``keys`` of ``held`` in one session, equal ones too: the number of sessions they share."""
    other = held.select(*SESSION, *[F.col(k).alias(f"other_{k}") for k in keys])
    return held.join(other, SESSION).groupBy(*keys, *[f"other_{k}" for k in keys]).agg(F.count("*").alias("shared"))


def related_products(events: DataFrame, n: int = 10, wide: int = 100) -> DataFrame:
    """For each product, the ``n`` others with the highest share of common sessions.

    The share is that of the sessions with both among those with either. Ties go
    to more common sessions, then to the smaller id.

    Sessions of up to ``wide`` products are paired product by product. A longer one,
    such as a crawler's, would give the square of its products, so there products
    are grouped by the set of wide sessions that hold them. To any product, those of one
    group that it meets in wide sessions alone rank by their number of sessions,
    then id. So the first n + 1 of each group are all that can be among its n
    best, and the result does not depend on ``wide``.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    held = session_products(events)
    widths = held.groupBy(*SESSION).agg((F.count("*") > wide).alias("is_wide"))
    held = held.join(widths, SESSION)
    in_wide = F.when(F.col("is_wide"), F.xxhash64(*SESSION)), F.when(F.col("is_wide"), F.xxhash64(F.lit("again"), *SESSION))
    # Two order-free 64-bit hashes stand for a product's set of wide sessions; null if it has none.
    products = held.groupBy("product_id").agg(F.count("*").alias("sessions"), F.bit_xor(in_wide[0]).alias("set_a"),
                                              F.bit_xor(in_wide[1]).alias("set_b"))
    sets = ["set_a", "set_b"]
    set_sessions = held.where("is_wide").join(products, "product_id").select(*SESSION, *sets).distinct()
    shared_wide = _common(set_sessions, sets)
    others = products.select(*[F.col(c).alias(f"other_{c}") for c in products.columns])

    in_group = Window.partitionBy("other_set_a", "other_set_b").orderBy("other_sessions", "other_product_id")
    heads = others.where("other_set_a is not null").withColumn("nth", F.row_number().over(in_group)).where(F.col("nth") <= n + 1).drop("nth")
    met_in_wide = products.join(shared_wide, sets).join(heads, ["other_set_a", "other_set_b"])

    narrow = _common(held.where(~F.col("is_wide")).select(*SESSION, "product_id"), ["product_id"]).withColumnRenamed("shared", "shared_narrow")
    met_in_narrow = (narrow.where("product_id <> other_product_id").join(products, "product_id").join(others, "other_product_id")
                     .join(shared_wide, [*sets, "other_set_a", "other_set_b"], "left")
                     .withColumn("shared", F.col("shared_narrow") + F.coalesce("shared", F.lit(0))))

    columns = ["product_id", "other_product_id", "sessions", "other_sessions"]
    pairs = met_in_narrow.select(*columns, "shared").union(met_in_wide.where("product_id <> other_product_id").select(*columns, "shared"))
    # A pair found both ways has its full count in the narrow part, which is the larger one.
    pairs = pairs.groupBy(*columns).agg(F.max("shared").alias("common_sessions"))
    similarity = F.col("common_sessions") / (F.col("sessions") + F.col("other_sessions") - F.col("common_sessions"))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("common_sessions"), "other_product_id")
    return pairs.withColumn("similarity", similarity).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n).select(
        "product_id", "rank", F.col("other_product_id").alias("related_product_id"), "common_sessions", "similarity")
