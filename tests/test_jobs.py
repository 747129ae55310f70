"""Write jobs: view failures, repeated batches, backfill resume, archive and ingest reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import merge, product_windows as pw, sessions
from clickpulse.plans.jobs import backfill_history, day_windows, write_metric_batch
from clickpulse.sinks.store import MetricStore
from tests.helpers import at, events_df


def _events(spark):
    rows = [dict(event_type="CLICK", product_id=1, session_id="s", user_id=5, t=s) for s in (0, 30, 400)]
    rows += [dict(event_type="PURCHASE", product_id=1, session_id="s", user_id=5, t=86_390),
             dict(event_type="CLICK", product_id=2, session_id="u", user_id=6, t=86_410)]
    return events_df(spark, rows)


def _table(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


KEY_AND_VALUES = ["product_id", "window_start", "window_type", "click_count", "cart_count", "purchase_count"]


def test_view_failure_is_logged_and_history_still_written(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    events = _events(spark)

    def failing_view(rows):
        raise RuntimeError("serving store unavailable")

    log = write_metric_batch(spark, store, pw.tumbling_windows(events), sessions.session_windows(events), 0,
                             product_view_writer=failing_view)
    by_kind = {(r.kind, r.window_type): r for r in log.collect()}
    assert by_kind[("product", "TUMBLING_5M")].serving_ok is False
    assert by_kind[("session", None)].serving_ok is True
    assert by_kind[("product", "TUMBLING_5M")].row_count == 4
    assert store.read_products(spark).count() == 4 and store.read_sessions(spark).count() == 2


def test_history_failure_fails_the_batch(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    bad = pw.tumbling_windows(_events(spark)).withColumn(
        "click_count", F.raise_error(F.lit("history write failed")).cast("long"))
    with pytest.raises(Exception):
        write_metric_batch(spark, store, bad, None, 0, product_view_writer=lambda r: None)


def test_repeated_batch_changes_nothing(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    events = _events(spark)
    rows = pw.all_windows(events)
    write_metric_batch(spark, store, rows, sessions.session_windows(events), 0)
    first = (_table(store.read_products(spark), ["id", *KEY_AND_VALUES]), _table(store.read_sessions(spark), ["session_id", "total_events"]))
    write_metric_batch(spark, store, rows, sessions.session_windows(events), 0)
    again = (_table(store.read_products(spark), ["id", *KEY_AND_VALUES]), _table(store.read_sessions(spark), ["session_id", "total_events"]))
    assert first == again
    assert len(store.read_write_log(spark).collect()) == 3
    views = store.read_view(spark, "latest_product_metrics").count()
    assert views == 4


def test_backfill_matches_one_merge_and_resumes(spark, tmp_path):
    events = _events(spark)
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    backfill_history(spark, events, store, days=[days[1]])
    backfill_history(spark, events, store, days=list(reversed(days)))
    backfill_history(spark, events, store, days=days)
    once = merge.upsert_product_metrics(store.read_products(spark).limit(0), pw.all_windows(events))
    assert _table(store.read_products(spark), KEY_AND_VALUES) == _table(once, KEY_AND_VALUES)
    finished = {r.day for r in spark.read.parquet(f"{store.root}/_backfill_days").collect()}
    assert finished == set(days)


def test_backfill_stores_each_moment_of_a_product_once(spark, tmp_path):
    # Three clicks at one moment, one of them stored twice.
    events = events_df(spark, [dict(event_type="CLICK", product_id=1, t=5, log_offset=o) for o in (1, 2, 3, 3)])
    backfill_history(spark, events, MetricStore(str(tmp_path)))
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/backfill_events")
    assert [(r.product_id, r.c) for r in stored.collect()] == [(1, 3)]


def test_day_windows_keep_windows_that_cross_midnight_whole(spark):
    events = _events(spark)
    d1 = day_windows(events, dt.date(2024, 1, 1))
    sliding = {(r.product_id, r.window_end): r.click_count + r.purchase_count for r in d1.where("window_type = 'HOPPING_1M'").collect()}
    full = {(r.product_id, r.window_end): r.click_count + r.purchase_count
            for r in pw.sliding_windows(events).collect()}
    assert all(full[k] == v for k, v in sliding.items())


def test_views_keep_the_newest_window_and_take_resent_values(spark, tmp_path):
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)

    def batch(rows, batch_id):
        write_metric_batch(spark, store, pw.tumbling_windows(events_df(spark, rows)), None, batch_id)

    batch([dict(event_type="CLICK", product_id=1, t=301), dict(event_type="CLICK", product_id=1, t=302),
           dict(event_type="CLICK", product_id=2, t=5)], 0)
    batch([dict(event_type="CLICK", product_id=1, t=10)], 1)
    scores = {r.product_id: r.click_score for r in store.leaderboard_scores(spark).collect()}
    assert scores == {1: 2.0, 2: 1.0}
    batch([dict(event_type="CLICK", product_id=1, t=300 + i) for i in range(5)], 2)
    scores = {r.product_id: r.click_score for r in store.leaderboard_scores(spark).collect()}
    assert scores == {1: 5.0, 2: 1.0}
    snapshot = {(r.product_id, r.window_start): r.click_count for r in store.read_view(spark, "window_click_snapshot").collect()}
    assert sorted(snapshot.values()) == [1, 1, 5]
