import datetime as dt
import json

from pyspark.sql import functions as F

from clickpulse.schemas import EVENT_LOG, INGEST_REQUESTS
from clickpulse.sinks import records as sink
from clickpulse.sources import event_log
from tests.helpers import T0, events_df, utc


def requests_df(spark, bodies):
    return spark.createDataFrame([(i, None, T0, b) for i, b in enumerate(bodies)], INGEST_REQUESTS)


def test_decode_flags_corrupt_records(spark):
    # Event payloads made up for the test; some are deliberately corrupt.
    payloads = [
        '{oops',
        '{"eventId": "e1", "userId": 5, "eventType": "click", "eventTime": "2024-01-01T00:00:00Z", "extra": 1}',
        '{"eventId": "e2", "userId": "7", "eventType": "PURCHASE", "eventTime": 1704067200.5,'
        ' "metadata": {"page": {"tags": ["x"]}}}',
        '{"eventId": "e3", "userId": "seven", "eventType": "CLICK"}',
        None,
        '{"eventId": "e4", "eventType": "SEARCH", "eventTime": "yesterday"}',
    ]
    log = spark.createDataFrame([(0, i, None, T0, p) for i, p in enumerate(payloads)], EVENT_LOG)
    rows = {r.log_offset: r for r in event_log.decode_event_log(log).collect()}
    assert 4 not in rows
    assert [rows[i].corrupt for i in (0, 1, 2, 3, 5)] == [True, False, False, True, True]
    assert rows[1].event_type == "CLICK" and rows[1].user_id == 5
    assert rows[2].user_id == 7 and utc(rows[2].event_time) == T0 + dt.timedelta(seconds=0.5)
    assert json.loads(rows[2].metadata) == {"page": {"tags": ["x"]}}
    assert rows[0].event_id is None


def test_published_events_round_trip(spark):
    # Events made up for the test.
    df = events_df(spark, [
        dict(event_id="a", user_id=1, session_id="s", event_type="CLICK", product_id=4, price=1.25,
             metadata='{"device": "app", "page": {"depth": 3}, "q": "東京"}', t=1.5),
        dict(event_id="b", user_id=None, session_id="my-session", event_type="EXIT", t=2),
        dict(event_id="c", user_id=None, session_id=None, event_type=None, t=3),
    ])
    rows = {r.log_offset: r for r in sink.publish_events(df).collect()}
    assert rows[0].record_key == "1" and rows[1].record_key == "my-session" and rows[2].record_key is None
    v0 = json.loads(rows[0].value)
    assert v0["metadata"] == {"device": "app", "page": {"depth": 3}, "q": "東京"}
    assert v0["eventTime"] == "2024-01-01T00:00:01.500000Z" and v0["price"] == 1.25
    assert "userId" not in json.loads(rows[1].value) and "sourceIp" not in v0


def test_extreme_values_mark_records_instead_of_failing(spark):
    # Payloads made up for the test, with values out of any sensible range and a repeated key.
    payloads = ['{"eventId": "a", "eventType": "CLICK", "eventTime": 99999999999999}',
                '{"eventId": "b", "eventType": "CLICK", "eventTime": 1e300}',
                '{"eventId": "c", "userId": 99999999999999999999999, "eventType": "CLICK"}',
                '{"eventId": "d", "eventType": "CLICK", "eventTime": -99999999999}',
                '{"eventId": "e", "userId": 3, "userId": 4, "eventType": "CLICK"}']
    log = spark.createDataFrame([(0, i, None, T0, p) for i, p in enumerate(payloads)], EVENT_LOG)
    rows = {r.log_offset: r for r in event_log.decode_event_log(log).collect()}
    assert [rows[i].corrupt for i in range(4)] == [True, True, True, True]
    assert rows[4].corrupt is False and rows[4].user_id == 4


def test_published_metrics_decode_back_to_their_rows(spark):
    from clickpulse.operators import product_windows as pw

    # Events made up for the test.
    events = events_df(spark, [dict(event_type=t, product_id=p, t=s) for t, p, s in
                               [("CLICK", 1, 0), ("PURCHASE", 1, 20), ("CLICK", 1, 40), ("ADD_TO_CART", 2, 400)]])
    rows = pw.all_windows(events)
    records = sink.publish_metrics(rows, events.limit(0).select(
        "session_id", "user_id", F.col("event_time").alias("window_start"), F.col("event_time").alias("window_end"),
        F.lit(1).cast("long").alias("total_events"), F.lit(False).alias("has_purchase")))
    schema = ("productId bigint, windowType string, windowStart string, windowEnd string, clickCount bigint, "
              "cartCount bigint, purchaseCount bigint, exitCount bigint, conversionRate decimal(23,4), computedAt string")
    decoded = records.select("record_key", F.from_json("value", schema).alias("v")).select(
        "record_key", "v.productId", "v.windowType", F.col("v.windowStart").cast("timestamp").alias("window_start"),
        F.col("v.windowEnd").cast("timestamp").alias("window_end"), "v.clickCount", "v.cartCount", "v.purchaseCount",
        "v.exitCount", "v.conversionRate")
    got = sorted(tuple(r)[1:] for r in decoded.collect())
    want = sorted(tuple(r) for r in rows.select("product_id", "window_type", "window_start", "window_end", "click_count",
                                               "cart_count", "purchase_count", "exit_count", "conversion_rate").collect())
    assert got == want
    assert all(r.record_key == str(r.productId) for r in decoded.collect())
