import random

import pytest

from clickpulse.operators import presence, sessions
from tests.helpers import at, events_df, secs


def test_gap_of_exactly_ten_minutes_stays_together(spark):
    df = events_df(spark, [dict(session_id="s", event_type="CLICK", t=0), dict(session_id="s", event_type="CLICK", t=600),
                           dict(session_id="s", event_type="CLICK", t=1200.001)])
    got = sorted((secs(r.window_start), secs(r.window_end), r.total_events) for r in sessions.session_windows(df).collect())
    assert got == [(0.0, 600.0, 2), (1200.001, 1200.001, 1)]


def test_out_of_order_arrival_bridges_into_one_session(spark):
    df = events_df(spark, [dict(session_id="s", t=0), dict(session_id="s", t=630), dict(session_id="s", t=590)])
    (row,) = sessions.session_windows(df).collect()
    assert (secs(row.window_start), secs(row.window_end), row.total_events) == (0.0, 630.0, 3)


def test_session_user_purchase_and_nulls(spark):
    df = events_df(spark, [
        dict(session_id="s", user_id=None, event_type="CLICK", t=0),
        dict(session_id="s", user_id=9, event_type="PURCHASE", t=5),
        dict(session_id="s", user_id=3, event_type=None, t=5),
        dict(session_id=None, user_id=1, event_type="CLICK", t=6),
        dict(session_id="t", user_id=None, event_type="CLICK", t=6),
    ])
    rows = {r.session_id: r for r in sessions.session_windows(df).collect()}
    assert set(rows) == {"s", "t"}
    assert rows["s"].user_id == 3 and rows["s"].has_purchase and rows["s"].total_events == 3
    assert rows["t"].user_id is None and not rows["t"].has_purchase


def _brute_sessions(evs, gap):
    out = []
    by = {}
    for s, t in evs:
        by.setdefault(s, []).append(t)
    for s, ts in by.items():
        ts.sort()
        cur = [ts[0]]
        for t in ts[1:]:
            if t - cur[-1] > gap:
                out.append((s, cur[0], cur[-1], len(cur)))
                cur = [t]
            else:
                cur.append(t)
        out.append((s, cur[0], cur[-1], len(cur)))
    return sorted(out)


@pytest.mark.parametrize("chunk_seconds", [1, 60, 3600])
def test_sessions_match_definition_across_chunks(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    evs = [(rnd.choice(["a", "b"]), rnd.randrange(0, 20_000)) for _ in range(200)]
    df = events_df(spark, [dict(session_id=s, t=t) for s, t in evs])
    rows = sessions.session_windows(df, chunk_seconds=chunk_seconds).collect()
    got = sorted((r.session_id, secs(r.window_start), secs(r.window_end), r.total_events) for r in rows)
    assert got == _brute_sessions(evs, 600)


def test_activations_and_active_users(spark):
    df = events_df(spark, [dict(user_id=7, t=0), dict(user_id=7, t=600), dict(user_id=7, t=3000), dict(user_id=None, t=10)])
    (act,) = presence.user_activations(df, at(3600)).collect()
    assert act.activations == 2
    assert presence.active_users(df, at(3600)).count() == 1
    assert presence.active_users(df, at(4800)).count() == 0
    assert presence.active_user_count(df, at(4800)).first().active_users == 0
    assert presence.active_user_count(df, at(3600), mode="activations").first().active_users == 2


def test_equal_instants_activate_once(spark):
    df = events_df(spark, [dict(user_id=1, t=0), dict(user_id=1, t=0, log_offset=5)])
    assert presence.user_activations(df, at(100)).first().activations == 1


@pytest.mark.parametrize("chunk_seconds", [1, 3600])
def test_activations_match_definition(spark, chunk_seconds):
    rnd = random.Random(5)
    evs = [(rnd.choice([1, 2]), rnd.randrange(0, 20_000)) for _ in range(150)]
    df = events_df(spark, [dict(user_id=u, t=t) for u, t in evs])
    got = {r.user_id: r.activations for r in presence.user_activations(df, at(30_000), chunk_seconds=chunk_seconds).collect()}
    expected = {}
    for u in {u for u, _ in evs}:
        ts = sorted({t for uu, t in evs if uu == u})
        expected[u] = sum(1 for i, t in enumerate(ts) if i == 0 or t - ts[i - 1] >= 1800)
    assert got == expected


def test_active_users_series_counts_distinct_users(spark):
    df = events_df(spark, [dict(user_id=1, t=0), dict(user_id=1, t=10), dict(user_id=2, t=20)])
    rows = presence.active_users_series(df).collect()
    assert len(rows) == 6 and all(r.active_users == 2 for r in rows)
    approx = presence.active_users_series_approx(df).collect()
    assert sorted(r.approx_active_users for r in approx) == [2.0] * 6
