import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickpulse.functions.metrics import conversion_rate
from clickpulse.operators import product_windows as pw
from clickpulse.operators.records import product_events
from tests.helpers import at, events_df, secs


def four_events(spark):
    return events_df(spark, [
        dict(event_id="event-1", user_id=101, session_id="session-1", event_type="CLICK", product_id=42, t=0),
        dict(event_id="event-2", user_id=102, session_id="session-2", event_type="CLICK", product_id=42, t=30),
        dict(event_id="event-3", user_id=103, session_id="session-3", event_type="PURCHASE", product_id=42, t=60),
        dict(event_id="event-99", user_id=199, session_id="session-99", event_type="CLICK", product_id=99, t=400),
    ])


def test_tumbling_counts_and_rate(spark):
    rows = {(r.product_id, secs(r.window_start)): r for r in pw.tumbling_windows(four_events(spark)).collect()}
    assert set(rows) == {(42, 0.0), (99, 300.0)}
    r42 = rows[(42, 0.0)]
    assert (r42.click_count, r42.cart_count, r42.purchase_count, r42.exit_count) == (2, 0, 1, 0)
    assert r42.conversion_rate == Decimal("0.5000") and r42.window_type == "TUMBLING_5M"
    assert secs(r42.window_end) == 300.0
    assert rows[(99, 300.0)].conversion_rate == Decimal("0.0000")


def test_tumbling_boundary_is_half_open(spark):
    df = events_df(spark, [dict(event_type="CLICK", product_id=1, t=299.999), dict(event_type="CLICK", product_id=1, t=300)])
    starts = sorted(secs(r.window_start) for r in pw.tumbling_windows(df).collect())
    assert starts == [0.0, 300.0]


def test_null_and_productless_events_are_not_counted(spark):
    df = events_df(spark, [dict(event_type=None, product_id=5, t=1), dict(event_type="EXIT", t=2),
                           dict(event_type="PAGE_VIEW", product_id=5, t=3)])
    assert pw.tumbling_windows(df).count() == 0


def test_exits_only_with_include_exits(spark):
    df = events_df(spark, [dict(event_type="EXIT", product_id=7, t=5)])
    assert pw.tumbling_windows(df).count() == 0
    (row,) = pw.tumbling_windows(df, include_exits=True).collect()
    assert (row.click_count, row.exit_count, row.conversion_rate) == (0, 1, Decimal("0.0000"))


def test_copies_count_once_and_redeliveries_count_again(spark):
    df = events_df(spark, [
        dict(event_id="a", event_type="CLICK", product_id=1, t=1, log_offset=10),
        dict(event_id="a", event_type="CLICK", product_id=1, t=1, log_offset=10),
        dict(event_id="a", event_type="CLICK", product_id=1, t=1, log_offset=11),
    ])
    assert product_events(df).count() == 2
    (row,) = pw.event_counts(df).collect()
    assert row.click_count == 2 and row.total_events == 2


def test_conversion_rate_rounds_half_up_and_is_uncapped(spark):
    df = spark.createDataFrame([(1, 32), (2, 3), (10, 1), (1, 0), (1, 8), (5, 80000)], "p long, c long")
    got = [r.rate for r in df.select(conversion_rate("p", "c").alias("rate")).collect()]
    assert got == [Decimal("0.0313"), Decimal("0.6667"), Decimal("10.0000"), Decimal("0.0000"),
                   Decimal("0.1250"), Decimal("0.0001")]


def test_sliding_windows_of_the_four_events(spark):
    rows = pw.sliding_windows(four_events(spark)).where("product_id = 42").collect()
    got = sorted((secs(r.window_start) * 1000, secs(r.window_end) * 1000, r.click_count, r.purchase_count) for r in rows)
    assert got == [(-300000, 0, 1, 0), (-270000, 30000, 2, 0), (-240000, 60000, 2, 1),
                   (1, 300001, 1, 1), (30001, 330001, 0, 1)]
    assert all(r.window_type == "HOPPING_1M" for r in rows)


def _brute_sliding(events, d):
    by_product = {}
    for p, t, typ in events:
        by_product.setdefault(p, []).append((t, typ))
    out = {}
    for p, evs in by_product.items():
        ends = {t for t, _ in evs} | {t + d + 1 for t, _ in evs}
        for e in ends:
            inside = [typ for t, typ in evs if e - d <= t <= e]
            if inside:
                out[(p, e)] = (inside.count("CLICK"), inside.count("ADD_TO_CART"), inside.count("PURCHASE"))
    return out


@pytest.mark.parametrize("chunk_seconds", [1, 301, 3600])
def test_sliding_matches_definition_across_chunks(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    evs = [(rnd.choice([1, 2, 3]), rnd.randrange(0, 1_500_000, 250), rnd.choice(["CLICK", "ADD_TO_CART", "PURCHASE"]))
           for _ in range(300)]
    df = events_df(spark, [dict(product_id=p, event_type=typ, t=t / 1000) for p, t, typ in evs])
    rows = pw.sliding_windows(df, chunk_seconds=chunk_seconds).collect()
    got = {(r.product_id, round(secs(r.window_end) * 1000)): (r.click_count, r.cart_count, r.purchase_count) for r in rows}
    assert got == _brute_sliding(evs, 300_000)


def test_hopping_windows_of_the_four_events(spark):
    rows = pw.hopping_windows(four_events(spark)).where("product_id = 42").collect()
    got = sorted((secs(r.window_start), r.click_count, r.purchase_count) for r in rows)
    assert got == [(-240.0, 2, 0), (-180.0, 2, 1), (-120.0, 2, 1), (-60.0, 2, 1), (0.0, 2, 1), (60.0, 0, 1)]
    assert all(r.window_type == "HOPPING_5M_1M" for r in rows)


def test_hopping_counts_add_up_to_five_per_record(spark):
    df = four_events(spark)
    total = pw.hopping_windows(df).agg(F.sum(F.col("click_count") + F.col("cart_count") + F.col("purchase_count"))).first()[0]
    assert total == 5 * 4


def test_all_windows_unions_both_kinds(spark):
    kinds = {r.window_type for r in pw.all_windows(four_events(spark)).collect()}
    assert kinds == {"TUMBLING_5M", "HOPPING_1M"}


def test_windows_can_follow_the_record_timestamp(spark):
    df = events_df(spark, [dict(event_type="CLICK", product_id=1, t=10, record_time=at(400))])
    by_event = [secs(r.window_start) for r in pw.tumbling_windows(df).collect()]
    by_record = [secs(r.window_start) for r in pw.tumbling_windows(df, time_col="record_time").collect()]
    assert by_event == [0.0] and by_record == [300.0]
