"""Dead letters go back to the log once, and a rebuild from the raw topic equals the queries over typed events."""

import pytest
from pyspark.sql import functions as F

from clickpulse.operators import product_windows, sessions
from clickpulse.plans import recovery
from clickpulse.schemas import DEAD_LETTER_LOG, EVENT_LOG
from clickpulse.sinks.records import publish_events
from tests.helpers import at, events_df, secs


# The payloads are made up for the test; some are broken on purpose.
LETTERS = [
    (1, "a", at(0), '{"eventId":"a","userId":7,"sessionId":"s"}'),
    (2, "a", at(1), '{"eventId":"a","userId":8}'),
    (3, "b", at(2), '{"eventId":"b","sessionId":"s2"}'),
    (4, "c", at(3), '{"eventId":"c","userId"'),
    (5, "c", at(4), '{"eventId":"c"}'),
    (6, "d", at(5), None),
    (7, "e", at(6), '{"eventId":"e","userId":1}'),
    (8, "f", at(7), '{"eventId":"f","userId":1}'),
]
LOG = [(0, 0, "1", at(0), '{"eventId":"e","userId":1}'), (0, 1, "1", at(0), '{"eventId":"f","userId":"x"}'), (0, 2, "1", at(0), None)]


def test_redrive_sends_each_event_once(spark, tmp_path):
    letters, log = spark.createDataFrame(LETTERS, DEAD_LETTER_LOG), spark.createDataFrame(LOG, EVENT_LOG)
    root = str(tmp_path / "redrive")

    def stored(name):
        return spark.read.parquet(f"{root}/{name}").collect()

    recovery.write_redrive(spark, letters.where("log_offset < 4"), log, root)
    for _ in range(2):
        recovery.write_redrive(spark, letters, log, root)
    assert {r.log_offset: (r.outcome, r.publish_key) for r in stored("outcomes")} == {
        1: ("republished", "7"), 2: ("repeated", None), 3: ("republished", "s2"), 4: ("unreadable", None),
        5: ("republished", None), 6: ("unreadable", None), 7: ("present", None), 8: ("republished", "1")}
    assert sorted((r.event_id, r.payload) for r in stored("event_log")) == [
        (key, payload) for offset, key, _, payload in LETTERS if offset in (1, 3, 5, 8)]
    assert sorted(r.log_offset for r in stored("quarantine")) == [4, 6]


@pytest.fixture
def topic(spark, tmp_path):
    """A folder with the raw topic of a few events, a tombstone and a record that does not decode."""
    events = events_df(spark, [
        dict(user_id=1, session_id="s", product_id=5, event_type="CLICK", t=0),
        dict(user_id=1, session_id="s", product_id=5, event_type="PURCHASE", t=299.5),
        dict(user_id=1, session_id="s", product_id=5, event_type="PURCHASE", t=1799.9),
        dict(user_id=1, session_id="s", event_type="PAGE_VIEW", t=1799.9 + 1800),
        dict(user_id=2, product_id=6, event_type="ADD_TO_CART", t=50),
        dict(user_id=None, session_id="s", event_type=None, t=100),
    ])
    raw = publish_events(events).select("log_partition", "log_offset", "record_key", F.lit(at(9)).alias("record_time"),
                                        F.col("value").alias("payload"))
    other = spark.createDataFrame([(1, 0, "k", at(0), None), (1, 1, "k", at(0), "{"), (1, 2, "k", at(0.0015), '{"userId":3}')], EVENT_LOG)
    raw.select(*EVENT_LOG.fieldNames()).unionByName(other).write.parquet(str(tmp_path / "tables/event_log.parquet"))
    return str(tmp_path / "tables"), events


def test_rebuild_equals_the_queries_over_events(spark, topic):
    folder, events = topic
    first = recovery.rebuild_from_event_topic(spark, folder, run_id="rebuild-test").collect()
    again = recovery.rebuild_from_event_topic(spark, folder, run_id="rebuild-test").collect()
    assert sorted(map(str, first)) == sorted(map(str, again))

    def rows(branch):
        return sorted((r.record_key, secs(r.window_start), secs(r.window_end), r.event_count, r.purchase_count)
                      for r in first if r.branch == branch)

    def products(df):
        return sorted((str(r.product_id), secs(r.window_start), secs(r.window_end),
                       r.click_count + r.cart_count + r.purchase_count, r.purchase_count) for r in df.collect())

    assert rows("tumbling") == products(product_windows.tumbling_windows(events))
    assert rows("sliding") == products(product_windows.sliding_windows(events))
    assert [r[:4] for r in rows("session")] == sorted(
        (r.session_id, secs(r.window_start), secs(r.window_end), r.total_events) for r in sessions.session_windows(events).collect())
    # A pause of exactly 30 minutes begins a new period; a missing event time is the record's, cut to milliseconds.
    assert rows("presence") == [("1", 0, 1799.9, 3, 2), ("1", 3599.9, 3599.9, 1, 0), ("2", 50, 50, 1, 0), ("3", 0.001, 0.001, 1, 0)]


def test_recovery_runs_on_the_tables(spark, data_root):
    base = f"{data_root}/odd"
    letters = spark.read.parquet(f"{base}/dead_letter_log.parquet")
    outcomes = recovery.redrive_dead_letters(spark, base)
    assert outcomes.count() == letters.count() == outcomes.select("log_offset").distinct().count()
    rebuilt = recovery.rebuild_from_event_topic(spark, base)
    assert rebuilt.count() == rebuilt.select("branch", "record_key", "window_start").distinct().count() > 0
