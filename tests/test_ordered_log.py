"""The stored log as a stream: offset order, gaps, growth and restarts."""

from clickpulse.schemas import EVENT_LOG
from clickpulse.streaming.queries import stream_event_log
from tests.helpers import at

COLUMNS = ["log_partition", "log_offset", "record_key", "record_time", "payload"]


def _append(spark, folder, keys):
    # Payloads made up for the test; some records are tombstones.
    rows = [(p, o, None if o % 3 else str(o), at(o), None if o % 5 == 0 else "{\"n\": %d" % o) for p, o in keys]
    spark.createDataFrame(rows, EVENT_LOG).coalesce(1).write.mode("append").parquet(f"{folder}/event_log.parquet")


def _check_order(rows):
    for p in {r.log_partition for r in rows}:
        batches = [r.batch_id for r in sorted(rows, key=lambda r: r.log_offset) if r.log_partition == p]
        assert batches == sorted(batches)


def test_records_come_in_order_once_and_go_on_after_a_stop(spark, tmp_path):
    folder, run = str(tmp_path), f"log-{tmp_path.name}"
    # Offsets in mixed order and with gaps; partition 2 is short.
    first = [(p, o) for o in [*range(90, 0, -2), 5_000, 5_001] for p in (0, 1)] + [(2, 7)]
    _append(spark, folder, first)
    rows = stream_event_log(spark, folder, run, max_records=30).collect()
    assert sorted((r.log_partition, r.log_offset) for r in rows) == sorted(first)
    assert len({r.batch_id for r in rows}) >= 3
    _check_order(rows)
    more = [(p, o) for o in range(6_000, 6_100) for p in (0, 3)]
    _append(spark, folder, more)
    for _ in range(2):
        again = stream_event_log(spark, folder, run, max_records=30).collect()
        assert sorted((r.log_partition, r.log_offset) for r in again) == sorted(first + more)
        _check_order(again)
    assert {tuple(r) for r in rows} <= {tuple(r) for r in again}


def test_the_stream_equals_the_stored_log(spark, data_root):
    base = f"{data_root}/sf0.001"
    stored = spark.read.schema(EVENT_LOG).parquet(f"{base}/event_log.parquet")
    read = stream_event_log(spark, base, max_records=100)
    assert read.select("batch_id").distinct().count() > 1
    assert sorted(map(tuple, read.select(COLUMNS).collect()), key=str) == sorted(map(tuple, stored.select(COLUMNS).collect()), key=str)


def test_a_long_log_comes_in_few_batches(spark, tmp_path):
    keys = [(p, o) for o in range(5_000) for p in (0, 1)]
    _append(spark, str(tmp_path), keys)
    rows = stream_event_log(spark, str(tmp_path)).collect()
    assert sorted((r.log_partition, r.log_offset) for r in rows) == sorted(keys)
    assert 2 <= len({r.batch_id for r in rows}) <= 8
    _check_order(rows)
