"""Metric expressions: per-type counters and the conversion rate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

from clickpulse.schemas import RATE_TYPE


def conversion_rate(purchases: Column | str, clicks: Column | str) -> Column:
    """purchases / clicks rounded half up to 4 places, exactly; 0 without clicks.

    Rounds in integer arithmetic, ``(20000 p + c) div (2 c)`` ten-thousandths, so
    no intermediate decimal rounding can push a value over a half-way point.
    Not capped: 10 purchases on 1 click give 10.0000.
    """
    p = (F.col(purchases) if isinstance(purchases, str) else purchases).cast("long")
    c = (F.col(clicks) if isinstance(clicks, str) else clicks).cast("long")
    ten_thousandths = F.call_function("div", p * 20000 + c, c * 2)
    scaled = ten_thousandths.cast("decimal(23,0)") * F.lit(Decimal("0.0001"))
    return F.when(c > 0, scaled).otherwise(F.lit(Decimal("0.0000"))).cast(RATE_TYPE)


def count_type(type_col: Column, event_type: str) -> Column:
    """Aggregate: rows of one exact event type."""
    return F.count_if(type_col == F.lit(event_type))
