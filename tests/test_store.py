"""Stored tables: failed merges, touched partitions, repeated batches and wide batches."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import audit, product_windows as pw, records, sessions
from clickpulse.sinks import tables
from clickpulse.sinks.store import MetricStore
from clickpulse.sinks.tables import append_new
from tests.helpers import at, events_df, secs


def _clicks(spark, *products):
    return pw.tumbling_windows(events_df(spark, [dict(event_type="CLICK", product_id=p, t=5) for p in products]))


def _stored(store, spark):
    return {r.product_id: (r.id, r.click_count) for r in store.read_products(spark).collect()}


def test_a_failed_merge_keeps_stored_rows_and_its_retry_adds_the_new_ones(spark, tmp_path, monkeypatch):
    store = MetricStore(str(tmp_path / "store"))
    store.merge_products(spark, _clicks(spark, 1, 2))
    before = _stored(store, spark)
    more = _clicks(spark, 2, 2, 3, 4)
    fails_late = more.withColumn("click_count", F.when(F.col("product_id") == 4, F.raise_error(F.lit("disk lost")).cast("long"))
                                 .otherwise(F.col("click_count")))
    with pytest.raises(Exception):
        store.merge_products(spark, fails_late)
    assert _stored(store, spark) == before

    def lost(*_):
        raise OSError("lost between staging and overwriting")

    with monkeypatch.context() as broken:
        broken.setattr(tables, "overwrite_partitions", lost)
        with pytest.raises(OSError):
            store.merge_products(spark, more)
    assert _stored(store, spark) == before
    store.merge_products(spark, more)
    after = _stored(store, spark)
    assert {p: n for p, (_, n) in after.items()} == {1: 1, 2: 2, 3: 1, 4: 1} and after[1] == before[1]
    assert after[2][0] == before[2][0] and len({i for i, _ in after.values()}) == 4


def test_a_merge_rewrites_only_the_partitions_it_touches(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.merge_products(spark, pw.tumbling_windows(events_df(spark, [
        dict(event_type="CLICK", product_id=1, t=t) for t in (5, 86_405)])))
    files = {str(f): f.stat().st_mtime_ns for f in (tmp_path / "store" / "product_history").rglob("*.parquet")}
    store.merge_products(spark, _clicks(spark, 7))
    kept = [f for f in (tmp_path / "store" / "product_history").rglob("*.parquet") if files.get(str(f)) == f.stat().st_mtime_ns]
    assert [f.parent.name for f in kept] == ["window_date=2024-01-02"]
    assert not list((tmp_path / "store" / "staging").iterdir())


def test_micro_batches_lie_over_merged_rows_until_they_are_merged(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.merge_products(spark, _clicks(spark, 1, 2))
    before = _stored(store, spark)
    for _ in range(2):
        store.add_products(_clicks(spark, 2, 2, 3), 0, "TUMBLING_5M")
    assert _stored(store, spark) == {1: before[1], 2: (before[2][0], 2), 3: (None, 1)}
    store.merge_products(spark, _clicks(spark, 1, 1, 1))
    after = _stored(store, spark)
    assert {p: n for p, (_, n) in after.items()} == {1: 3, 2: 2, 3: 1} and len({i for i, _ in after.values()} - {None}) == 3


def test_sessions_merge_into_the_partition_of_their_first_start(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))

    def merge(*times):
        store.merge_sessions(spark, sessions.session_windows(events_df(spark, [
            dict(session_id="s", user_id=3, event_type="CLICK", t=t) for t in times])))

    merge(0, 5)
    for _ in range(2):
        merge(86_500, 86_501, 86_502)
    (row,) = store.read_sessions(spark).collect()
    assert (row.total_events, secs(row.start_time), secs(row.end_time)) == (3, 0, 86_502)


def test_append_over_a_thousand_days(spark, tmp_path):
    days = [(i, dt.date(2020, 1, 1) + dt.timedelta(days=i)) for i in range(1000)]
    path = str(tmp_path / "days")
    df = spark.createDataFrame(days, "id long, day date").repartition(1)
    for _ in range(2):
        append_new(spark, df, path, ["id"], ["day"])
    assert spark.read.parquet(path).count() == 1000


def test_step_funnel_follows_the_order_of_steps(spark):
    def session(name, *steps):
        return [dict(session_id=name, event_type=kind, t=t) for kind, t in steps]

    rows = (session("whole", ("CLICK", 0), ("ADD_TO_CART", 0), ("PURCHASE", 0))
            + session("cart-first", ("ADD_TO_CART", 0), ("CLICK", 10), ("PURCHASE", 20))
            + session("bought-early", ("CLICK", 0), ("PURCHASE", 5), ("ADD_TO_CART", 10))
            + session("across-slices", ("CLICK", 590), ("ADD_TO_CART", 1150), ("EXIT", 1700), ("PURCHASE", 2250))
            + session("split", ("CLICK", 0), ("ADD_TO_CART", 601))
            + session("midnight", ("CLICK", 86_390), ("ADD_TO_CART", 86_410))
            + session(None, ("CLICK", 0)))
    got = [(str(r.session_date), r.sessions, r.clicked, r.carted, r.purchased)
           for r in sessions.session_step_funnel(events_df(spark, rows)).collect()]
    assert got == [("2024-01-01", 7, 6, 4, 2)]


def test_category_rates_leave_out_null_categories(spark):
    rows = [dict(event_type=kind, product_id=1, category_id=c, t=t) for kind, c, t in
            [("CLICK", "a", 0), ("CLICK", "a", 299), ("CLICK", "a", 299), ("PURCHASE", "a", 10), ("PURCHASE", "A", 10),
             ("CLICK", None, 0), ("ADD_TO_CART", "a", 1), ("CLICK", "a", 300)]]
    got = {(r.category_id, r.click_count, r.purchase_count, str(r.conversion_rate))
           for r in pw.category_conversion_rates(events_df(spark, rows)).collect()}
    assert got == {("a", 3, 1, "0.3333"), ("A", 0, 1, "0.0000"), ("a", 1, 0, "0.0000")}


def test_a_purchase_closes_earlier_adds_only(spark):
    rows = [dict(event_type=kind, product_id=p, user_id=u, t=t) for kind, p, u, t in
            [("ADD_TO_CART", 1, 1, 0), ("PURCHASE", 1, 1, 5), ("ADD_TO_CART", 1, 1, 5), ("ADD_TO_CART", 1, 1, 6),
             ("ADD_TO_CART", 1, 1, 9), ("ADD_TO_CART", 2, 1, 0), ("PURCHASE", 2, 2, 9), ("ADD_TO_CART", None, 1, 0)]]
    got = {(r.user_id, r.product_id, r.add_count) for r in records.open_carts(events_df(spark, rows)).collect()}
    assert got == {(1, 1, 2), (1, 2, 1)}
    assert min(r.first_added_at for r in records.open_carts(events_df(spark, rows)).where("product_id = 1").collect()).second == at(6).second


def test_merged_history_has_no_missing_or_different_window(spark, tmp_path):
    events = events_df(spark, [dict(event_type="CLICK", product_id=p, t=t) for p, t in [(1, 5), (1, 400), (2, 5)]])
    store = MetricStore(str(tmp_path / "store"))
    store.merge_products(spark, _clicks(spark, 1, 1, 9))

    def problems():
        return Counter(r.problem for r in audit.reconcile_history(pw.tumbling_windows(events), store.read_products(spark)).collect())

    assert problems() == {"different": 1, "missing": 2, "unexplained": 1}
    store.merge_products(spark, pw.tumbling_windows(events))
    assert problems() == {"unexplained": 1}
