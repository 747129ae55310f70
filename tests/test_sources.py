"""Readers take tables in other file formats than parquet."""

from clickpulse.sources.tables import read_table
from clickpulse.streaming.sources import read_stream
from tests.helpers import events_df


def test_json_tables_read_as_batch_and_stream(spark, tmp_path):
    rows = events_df(spark, [dict(event_type="CLICK", product_id=p, t=p) for p in (1, 2, 3)])
    rows.write.json(str(tmp_path / "user_events.json"))
    assert sorted(read_table(spark, str(tmp_path), "user_events", fmt="json").collect()) == sorted(rows.collect())
    out = str(tmp_path / "out")
    stream = read_stream(spark, str(tmp_path), "user_events", fmt="json", timeZone="UTC")
    (stream.writeStream.trigger(availableNow=True).option("checkpointLocation", str(tmp_path / "ckpt"))
     .format("parquet").start(out).awaitTermination())
    assert {r.product_id for r in spark.read.parquet(out).collect()} == {1, 2, 3}
