from decimal import Decimal

import pytest

from clickpulse.operators import merge, product_windows as pw, serving, sessions
from tests.helpers import at, events_df, secs, stored_products_df, stored_sessions_df


def test_leaderboard_ties_go_by_product_id_as_text_descending(spark):
    scores = spark.createDataFrame([(100, 1.0), (42, 1.0), (9, 1.0), (7, 2.0)], "product_id long, click_score double")
    got = [(r.product_id, r.rank) for r in serving.rank_scores(scores, 10).collect()]
    assert sorted(got, key=lambda x: x[1]) == [(7, 1), (9, 2), (42, 3), (100, 4)]


def test_leaderboard_returns_fewer_rows_and_rejects_zero(spark):
    scores = spark.createDataFrame([(42, 10.0), (7, 5.0)], "product_id long, click_score double")
    rows = sorted(serving.rank_scores(scores, 5).collect(), key=lambda r: r.rank)
    assert [(r.product_id, r.rank) for r in rows] == [(42, 1), (7, 2)]
    with pytest.raises(ValueError):
        serving.rank_scores(scores, 0)


def test_score_is_the_latest_window_and_never_expires(spark):
    rows = [dict(event_type="CLICK", product_id=5, t=i) for i in range(9)] + [dict(event_type="CLICK", product_id=5, t=301)]
    rows += [dict(event_type="CLICK", product_id=6, t=1), dict(event_type="PURCHASE", product_id=6, t=302)]
    scores = {r.product_id: r.click_score for r in serving.leaderboard_scores(pw.tumbling_windows(events_df(spark, rows))).collect()}
    assert scores == {5: 1.0, 6: 0.0}


def test_recent_leaderboard_forgets_idle_products(spark):
    df = events_df(spark, [dict(event_type="CLICK", product_id=1, t=0), dict(event_type="CLICK", product_id=2, t=3000)])
    got = [r.product_id for r in serving.recent_click_leaderboard(df, at(3100), max_age_seconds=300).collect()]
    assert got == [2]


def test_dashboard_sums_the_ten_scores(spark):
    df = events_df(spark, [dict(event_type="CLICK", product_id=p, user_id=p, t=10) for p in range(11)])
    board = serving.click_leaderboard(df, 10)
    (row,) = serving.dashboard_summary(df, board, at(60)).collect()
    assert row.total_events_5min == 10 and row.active_users == 11
    assert [e.rank for e in row.top_clicked_products] == list(range(1, 11))
    assert secs(row.generated_at) == 60.0


def test_dashboard_on_empty_input(spark):
    df = events_df(spark, [])
    board = serving.click_leaderboard(df, 10)
    (row,) = serving.dashboard_summary(df, board, at(60)).collect()
    assert (row.active_users, row.total_events_5min, row.top_clicked_products) == (0, 0, [])


def _stored_row(id_, product, start_s, wtype, clicks, created_s=0):
    return (id_, product, at(start_s), at(start_s + 300), wtype, clicks, 0, 0, 0, Decimal("0.0000"), at(created_s))


def test_fallback_only_when_live_board_is_empty(spark):
    stored = stored_products_df(spark, [_stored_row(1, 8, 1000, "TUMBLING_5M", None), _stored_row(2, 9, 1000, "TUMBLING_5M", 4),
                                        _stored_row(3, 10, 0, "TUMBLING_5M", 9)])
    empty = serving.click_leaderboard(events_df(spark, []), 10)
    got = sorted((r.rank, r.product_id, r.click_score) for r in serving.leaderboard_with_fallback(empty, stored, at(1200)).collect())
    assert got == [(1, 8, 0.0), (2, 9, 4.0)]
    live = serving.click_leaderboard(events_df(spark, [dict(event_type="CLICK", product_id=77, t=5)]), 10)
    got = [(r.product_id, r.rank) for r in serving.leaderboard_with_fallback(live, stored, at(1200)).collect()]
    assert got == [(77, 1)]
    no_history = stored_products_df(spark, [])
    assert serving.leaderboard_with_fallback(empty, no_history, at(1200)).count() == 0


def test_product_upsert_updates_inserts_and_is_idempotent(spark):
    stored = stored_products_df(spark, [_stored_row(5, 42, 0, "TUMBLING_5M", 1, created_s=-10),
                                        _stored_row(6, 43, 0, "TUMBLING_5M", None)])
    events = events_df(spark, [dict(event_type="CLICK", product_id=42, t=1), dict(event_type="CLICK", product_id=42, t=2),
                               dict(event_type="CLICK", product_id=44, t=3)])
    new = pw.tumbling_windows(events)
    merged = merge.upsert_product_metrics(stored, new)
    rows = {r.product_id: r for r in merged.collect()}
    assert rows[42].id == 5 and rows[42].click_count == 2 and secs(rows[42].created_at) == -10.0
    assert rows[43].click_count is None and rows[43].id == 6
    assert rows[44].id > 6 and rows[44].click_count == 1
    again = {r.product_id: (r.id, r.click_count) for r in merge.upsert_product_metrics(merged, new).collect()}
    assert again == {p: (r.id, r.click_count) for p, r in rows.items()}


def test_lookup_finds_stored_keys(spark):
    stored = stored_products_df(spark, [_stored_row(5, 42, 0, "TUMBLING_5M", 3)])
    new = pw.tumbling_windows(events_df(spark, [dict(event_type="CLICK", product_id=42, t=1),
                                                dict(event_type="CLICK", product_id=43, t=1)]))
    got = {r.product_id: (r.stored_id, r.stored_click_count) for r in merge.lookup_metrics(new, stored).collect()}
    assert got == {42: (5, 3), 43: (None, None)}


def test_session_upsert_keeps_first_start_and_takes_last_window(spark):
    events = events_df(spark, [dict(session_id="s", user_id=1, event_type="PURCHASE", t=0),
                               dict(session_id="s", user_id=1, event_type="CLICK", t=60),
                               dict(session_id="s", user_id=1, event_type="CLICK", t=3600),
                               dict(session_id="anon", user_id=None, event_type="CLICK", t=5)])
    windows = sessions.session_windows(events)
    merged = merge.upsert_session_metrics(stored_sessions_df(spark, []), windows)
    (row,) = merged.collect()
    assert (row.session_id, secs(row.start_time), secs(row.end_time), row.total_events, row.purchased, row.pages_visited) == \
        ("s", 0.0, 3600.0, 1, False, 0)
    stored = stored_sessions_df(spark, [("s", 99, at(-50), None, 7, 0, True), ("old", 2, at(-90), at(-80), 1, 0, None)])
    rows = {r.session_id: r for r in merge.upsert_session_metrics(stored, windows).collect()}
    assert rows["s"].user_id == 99 and secs(rows["s"].start_time) == -50.0 and rows["s"].total_events == 1
    assert rows["old"].purchased is None and rows["old"].total_events == 1
    twice = merge.upsert_session_metrics(merge.upsert_session_metrics(stored, windows), windows)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, merge.upsert_session_metrics(stored, windows).collect()))


def test_stored_history_reads(spark):
    from clickpulse.operators import history
    stored = stored_products_df(spark, [_stored_row(i, 42, 300 * i, "TUMBLING_5M", i) for i in range(5)])
    rows = history.product_history(stored, 42, "TUMBLING_5M", at(300), at(900)).collect()
    assert [secs(r.window_start) for r in rows] == [300.0, 600.0, 900.0]
    page = history.latest_product_windows(stored, 42, "TUMBLING_5M", page=1, size=2).collect()
    assert [(r.pos, r.id) for r in page] == [(3, 2), (4, 1)]
    with pytest.raises(ValueError):
        history.product_history(stored, 42, "TUMBLING_5M", None, at(1))
