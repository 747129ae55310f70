"""Stream equals batch: replay events as several files, one per micro-batch, and restart."""

from pyspark.sql import functions as F

from clickpulse.operators import product_windows as pw
from clickpulse.sinks.store import MetricStore
from clickpulse.sinks.tables import write_batch
from clickpulse.streaming import branches
from clickpulse.streaming.sources import read_stream
from tests.helpers import at, events_df, secs


def _write_files(spark, folder, batches):
    for i, rows in enumerate(batches):
        events_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/user_events.parquet")


def _rows(df):
    return sorted((r.product_id, r.window_start, r.click_count, r.cart_count, r.purchase_count) for r in df.collect())


def test_tumbling_stream_counts_on_time_rows_and_survives_restart(spark, tmp_path):
    folder = str(tmp_path / "tables")
    first = [dict(event_type="CLICK", product_id=1, t=10, log_offset=0), dict(event_type="PURCHASE", product_id=1, t=20, log_offset=1),
             dict(event_type="CLICK", product_id=1, t=20, log_offset=1)]  # a stored copy of offset 1
    second = [dict(event_type="CLICK", product_id=1, t=359, log_offset=2), dict(event_type="CLICK", product_id=2, t=30, log_offset=3)]
    third = [dict(event_type="CLICK", product_id=1, t=700, log_offset=4)]
    fourth = [dict(event_type="CLICK", product_id=3, t=40, log_offset=5)]
    _write_files(spark, folder, [first, second])
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    ckpt = str(tmp_path / "ckpt")

    def run():
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_product_branch(spark, events, store, "TUMBLING_5M", "5 minutes", None, ckpt).awaitTermination()

    run()
    # Files are read in modification order; write each after the previous run.
    _write_files(spark, folder, [third])
    run()
    _write_files(spark, folder, [fourth])
    run()
    run()
    got = {(r.product_id, (r.window_start - at(0).replace(tzinfo=None)).total_seconds() if r.window_start.tzinfo is None else 0):
           (r.click_count, r.purchase_count) for r in store.read_products(spark).collect()}
    # Offset 1 is counted once; the row at 40 s arrives after 700 s and its window has closed.
    assert got[(1, 0.0)] == (1, 1) and got[(2, 0.0)] == (1, 0) and got[(1, 300.0)] == (1, 0) and got[(1, 600.0)] == (1, 0)
    assert (3, 0.0) not in got
    log = store.read_write_log(spark).collect()
    assert sum(r.row_count for r in log) >= 4 and all(r.kind == "product" for r in log)
    scores = {r.product_id: r.click_score for r in store.leaderboard_scores(spark).collect()}
    assert scores[1] == 1.0


def test_hopping_stream_matches_batch_on_ordered_input(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [dict(event_type=t, product_id=p, t=s, log_offset=i)
            for i, (t, p, s) in enumerate([("CLICK", 1, 0), ("PURCHASE", 1, 61), ("ADD_TO_CART", 2, 130), ("CLICK", 1, 400)])]
    _write_files(spark, folder, [rows[:2], rows[2:]])
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
    branches.start_product_branch(spark, events, store, "HOPPING_5M_1M", "5 minutes", "1 minute",
                                  str(tmp_path / "ckpt")).awaitTermination()
    batch = pw.hopping_windows(events_df(spark, rows))
    assert _rows(store.read_products(spark)) == _rows(batch)


def test_sliding_stream_matches_batch_across_batches(spark, tmp_path):
    folder = str(tmp_path / "tables")
    spec = [("CLICK", 42, 0), ("CLICK", 42, 30), ("PURCHASE", 42, 60), ("CLICK", 99, 400), ("ADD_TO_CART", 42, 250),
            ("CLICK", 42, 500), ("CLICK", 42, 899.999)]
    rows = [dict(event_type=t, product_id=p, t=s, log_offset=i) for i, (t, p, s) in enumerate(spec)]
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    for part in (rows[:3], rows[3:5], rows[5:]):
        _write_files(spark, folder, [part])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_sliding_branch(spark, events, store, "HOPPING_1M", str(tmp_path / "ckpt")).awaitTermination()
    batch = pw.sliding_windows(events_df(spark, rows))
    assert _rows(store.read_products(spark)) == _rows(batch)


def test_stream_dedup_emits_first_reads_even_when_late(spark, tmp_path):
    folder = str(tmp_path / "tables")
    out = str(tmp_path / "out")
    batches = [
        [dict(event_id="a", t=1000, log_offset=0), dict(event_id="a", t=1000, log_offset=1)],
        [dict(event_id="a", t=1000, log_offset=2), dict(event_id="b", t=5000, log_offset=3)],
        [dict(event_id="c", t=10, log_offset=4), dict(event_id="a", t=1000, log_offset=5)],
    ]
    for part in batches:
        _write_files(spark, folder, [part])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_first_reads(spark, events, out, str(tmp_path / "ckpt"), delay_seconds=600).awaitTermination()
    got = sorted((r.event_id, r.log_offset) for r in spark.read.parquet(out).collect())
    # "c" is hours late but read first, so it is kept; "a" at offset 5 is past its hold and may reappear.
    assert ("a", 0) in got and ("b", 3) in got and ("c", 4) in got
    assert ("a", 1) not in got and ("a", 2) not in got


def test_stream_presence_counts_activations_in_time_order(spark, tmp_path):
    folder = str(tmp_path / "tables")
    table = str(tmp_path / "presence")
    # Arrives out of order: 50 min, then 0 min, then 10 min and 20 min.
    for part in ([dict(user_id=7, t=3000)], [dict(user_id=7, t=0)], [dict(user_id=7, t=600), dict(user_id=7, t=1200)]):
        _write_files(spark, folder, [part])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_presence(spark, events, table, str(tmp_path / "ckpt")).awaitTermination()
    # One table answers for any minute: a user is active from the event on, and no longer 30 minutes after it.
    for minute, active in [(-1, False), (0, True), (20, True), (49, True), (50, True), (79, True), (80, False)]:
        (row,) = branches.user_presence(spark, table, (60 * minute + int(at(0).timestamp())) * 10**6).collect()
        assert row.activations == 2 and secs(row.last_seen) == 3000 and row.active == active, minute


def test_stream_ingest_restart_neither_loses_nor_repeats(spark, tmp_path):
    from clickpulse.schemas import INGEST_REQUESTS
    from tests.helpers import T0
    folder = str(tmp_path / "tables")
    # Request bodies made up for the test.
    parts = [[(0, None, T0, '{"userId": 1, "eventType": "CLICK"}'), (1, None, T0, '{"userId": 0, "eventType": "CLICK"}')],
             [(2, None, T0, '{oops'), (3, None, T0, '{"userId": 2, "eventType": "exit", "sessionId": "s"}')]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for rows in parts:
        spark.createDataFrame(rows, INGEST_REQUESTS).coalesce(1).write.mode("append").parquet(f"{folder}/ingest_requests.parquet")
        for _ in range(2):
            requests = read_stream(spark, folder, "ingest_requests", max_files_per_trigger=1)
            branches.start_ingest(spark, requests, out, ckpt, "2024-03-06T00:00:00Z").awaitTermination()
    receipts = spark.read.parquet(f"{out}/receipts").collect()
    assert sorted(r.request_id for r in receipts) == [0, 1, 2, 3]
    assert spark.read.parquet(f"{out}/event_log").count() == 2
    assert spark.read.parquet(f"{out}/dead_letters").count() == 2


def test_session_stream_counts_late_rows_of_open_sessions(spark, tmp_path):
    folder = str(tmp_path / "tables")
    store = MetricStore(str(tmp_path / "store"))
    # The row at 300 s arrives five minutes after the one at 600 s; the last row closes the session.
    for i, t in enumerate((0, 600, 300, 9000, 9001)):
        _write_files(spark, folder, [[dict(session_id="s" if t < 9000 else "z", user_id=1, event_type="CLICK", t=t, log_offset=i)]])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_session_branch(spark, events, store, str(tmp_path / "ckpt")).awaitTermination()
    (row,) = store.read_sessions(spark).collect()
    assert row.session_id == "s" and row.total_events == 3


def test_stream_dedup_holds_an_id_from_its_latest_time(spark, tmp_path):
    folder, out = str(tmp_path / "tables"), str(tmp_path / "out")
    # "a" is read at 0 s and again at 500 s, which holds it while 1000 s is the latest time.
    for i, (event_id, t) in enumerate([("a", 0), ("a", 500), ("b", 1000), ("c", 1001), ("a", 900)]):
        _write_files(spark, folder, [[dict(event_id=event_id, event_type="CLICK", t=t, log_offset=i)]])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_first_reads(spark, events, out, str(tmp_path / "ckpt"), delay_seconds=600, buckets=2).awaitTermination()
    assert sorted(r.event_id for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_session_stream_merges_closed_sessions(spark, tmp_path):
    folder = str(tmp_path / "tables")
    store = MetricStore(str(tmp_path / "store"))
    store.seed(spark)
    parts = [[dict(session_id="s", user_id=1, event_type="CLICK", t=0, log_offset=0),
              dict(session_id="s", user_id=1, event_type="PURCHASE", t=300, log_offset=1)],
             [dict(session_id="s", user_id=1, event_type="CLICK", t=2000, log_offset=2),
              dict(session_id="t", user_id=2, event_type="CLICK", t=2100, log_offset=3)],
             [dict(session_id="z", user_id=3, event_type="CLICK", t=9000, log_offset=4)]]
    for rows in parts:
        _write_files(spark, folder, [rows])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_session_branch(spark, events, store, str(tmp_path / "ckpt")).awaitTermination()
    table = {r.session_id: r for r in store.read_sessions(spark).collect()}
    # "s" closed twice (0-300 s, then 2000 s): first start kept, last window's total and flag taken.
    assert table["s"].total_events == 1 and table["s"].purchased is False
    assert table["t"].total_events == 1 and "z" not in table


def test_live_sessions_show_open_sessions_and_join_them(spark, tmp_path):
    folder, table, ckpt = str(tmp_path / "tables"), str(tmp_path / "live"), str(tmp_path / "ckpt")

    def event(t, offset, **more):
        return dict(session_id="s", event_type="CLICK", t=t, log_offset=offset) | more

    def run(rows):
        _write_files(spark, folder, [rows])
        events = read_stream(spark, folder, "user_events", max_files_per_trigger=1)
        branches.start_session_updates(spark, events, table, ckpt).awaitTermination()
        return sorted((secs(r.window_start), secs(r.window_end), r.total_events, r.user_id, r.has_purchase)
                      for r in branches.live_sessions(spark, table).collect())

    assert run([event(0, 0, user_id=4), event(0, 0, user_id=4), event(660, 1)]) == [(0, 0, 1, 4, False), (660, 660, 1, None, False)]
    # A late event joins the two sessions; a repeated record counts once.
    assert run([event(300, 2, event_type="PURCHASE", user_id=5), event(660, 1)]) == [(0, 660, 3, 4, True)]
    # 11 minutes behind the latest event still counts.
    assert run([event(0, 3)]) == [(0, 660, 4, 4, True)]
    assert run([event(5000, 4)]) == [(0, 660, 4, 4, True), (5000, 5000, 1, None, False)]


def test_sliding_stream_spreads_a_hot_product(spark, tmp_path):
    # One product has all rows; no task of the running sums may hold more than some hours of it.
    rows = events_df(spark, [dict(event_type="CLICK", product_id=1, t=60 * i, log_offset=i) for i in range(3_000)])
    added, path = pw.moments(rows), str(tmp_path / "counts")
    write_batch(added.withColumn("hour", F.expr("t div 3600000")), path, 0, partition_cols=("hour",))
    changed = branches.changed_sliding_windows(spark, added, path, "HOPPING_1M")
    assert _rows(changed) == _rows(pw.sliding_windows(rows))
    plan = changed._jdf.queryExecution().toString()
    assert "Python" not in plan and "hashpartitioning(product_id" in plan
    late = pw.moments(events_df(spark, [dict(event_type="PURCHASE", product_id=1, t=90_000)]))
    write_batch(late.withColumn("hour", F.expr("t div 3600000")), path, 1, partition_cols=("hour",))
    ends = {secs(r.window_end) for r in branches.changed_sliding_windows(spark, late, path, "HOPPING_1M").collect()}
    assert {90_000, 90_240, 90_300.001} <= ends and len(ends) < 25


def test_sliding_stream_stores_one_file_an_hour(spark, tmp_path):
    rows = [dict(event_type="CLICK", product_id=i, t=60 * i) for i in range(120)]
    events_df(spark, rows).write.parquet(f"{tmp_path}/user_events.parquet")
    store = MetricStore(f"{tmp_path}/store")
    branches.start_sliding_branch(spark, read_stream(spark, str(tmp_path), "user_events"), store, "HOPPING_1M",
                                  f"{tmp_path}/checkpoint").awaitTermination()
    assert len(list((tmp_path / "store/sliding_counts").rglob("*.parquet"))) == 2


def test_sliding_stream_runs_no_batch_without_rows(spark, tmp_path):
    folder, store = str(tmp_path / "tables"), MetricStore(str(tmp_path / "store"))
    updated = []
    for first in (0, 5):
        _write_files(spark, folder, [[dict(event_type="CLICK", product_id=i, t=100 * i, log_offset=i) for i in range(first, first + 5)]])
        query = branches.start_sliding_branch(spark, read_stream(spark, folder, "user_events"), store, "HOPPING_1M", str(tmp_path / "ckpt"))
        query.awaitTermination()
        updated += [p["stateOperators"][0]["numRowsUpdated"] for p in query.recentProgress if p["stateOperators"]]
    assert updated == [5, 5]


def test_live_sessions_run_no_batch_without_rows(spark, tmp_path):
    folder = str(tmp_path / "tables")
    _write_files(spark, folder, [[dict(session_id="s", t=0, log_offset=0), dict(session_id="s", t=5000, log_offset=1)]])
    query = branches.start_session_updates(spark, read_stream(spark, folder, "user_events"), str(tmp_path / "live"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    assert [p["numInputRows"] for p in query.recentProgress] == [2]
