"""On the dirty tables (nulls, copies, redeliveries, late rows), each stream read in one pass equals its batch form."""

import pytest

from clickpulse.plans import product_metrics, sessions_presence
from clickpulse.streaming import queries as streams

METRIC = ["product_id", "window_type", "window_start", "window_end", "click_count", "cart_count", "purchase_count",
          "exit_count", "conversion_rate"]


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("stream,batch", [
    (streams.stream_tumbling_product_metrics, product_metrics.tumbling_product_metrics),
    (streams.stream_sliding_product_metrics, product_metrics.sliding_product_metrics),
    (streams.stream_hopping_product_metrics, product_metrics.hopping_product_metrics),
], ids=["tumbling", "sliding", "hopping"])
def test_product_streams(spark, data_root, stream, batch):
    base = f"{data_root}/odd"
    assert _rows(stream(spark, base), METRIC) == _rows(batch(spark, base), METRIC)


def test_dedup_stream(spark, data_root):
    base = f"{data_root}/odd"
    cols = ["event_id", "log_partition", "log_offset"]
    assert _rows(streams.stream_deduplicate_events(spark, base), cols) == _rows(product_metrics.deduplicate_events(spark, base), cols)


def test_live_session_stream(spark, data_root):
    base = f"{data_root}/odd"
    batch = sessions_presence.session_metrics(spark, base)
    assert _rows(streams.stream_session_updates(spark, base), batch.columns) == _rows(batch, batch.columns)


def test_presence_stream(spark, data_root):
    base = f"{data_root}/odd"
    table = streams.stream_active_users(spark, base)
    activations = {r.user_id: r.activations for r in table.collect()}
    batch = sessions_presence.user_activations(spark, base, as_of="2100-01-01T00:00:00Z")
    assert activations == {r.user_id: r.activations for r in batch.collect()}
    for as_of in (sessions_presence.DEFAULT_AS_OF, "2024-03-04T00:00:00Z", "2024-03-04T18:07:00Z"):
        active = {r.user_id for r in streams.stream_active_users(spark, base, "kept-table", as_of).where("active").collect()}
        assert active == {r.user_id for r in sessions_presence.active_users(spark, base, as_of).collect()}


def test_active_users_series_stream(spark, data_root):
    base = f"{data_root}/odd"
    cols = ["window_start", "window_end", "approx_active_users"]
    got = _rows(streams.stream_active_users_series_approx(spark, base), cols)
    want = _rows(sessions_presence.active_users_series_approx(spark, base), cols)
    assert got == want
