"""Sharding: movement when a shard is added, gapless slots, odd rows."""

import zlib
from collections import Counter

from pyspark.sql import functions as F

from clickpulse.llm.jump_shards import assign_shards, document_shards, number_slots


def test_one_more_shard_takes_only_its_share(spark):
    rows = assign_shards(spark.range(20_000), "id", 40)
    rows = assign_shards(rows, "id", 41, "more").cache()
    moved = rows.where("shard <> more")
    assert moved.where("more <> 40").count() == 0
    assert 20_000 / 41 * 0.7 < moved.count() < 20_000 / 41 * 1.3
    sizes = [r["count"] for r in rows.groupBy("shard").count().collect()]
    assert len(sizes) == 40 and max(sizes) < 1.35 * min(sizes)


def test_shard_depends_on_the_key_alone(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "b"), (7, "c"), (7, "d")], "k long, shard string")
    shards = {(r.k, r.shard) for r in assign_shards(rows, "k", 5).collect()}
    assert len(shards) == 2 and all(0 <= s < 5 for _, s in shards)
    assert [r.shard for r in assign_shards(rows, "k", 1).collect()] == [0] * 4


def test_slots_have_no_gap_with_one_hot_key(spark):
    rows = spark.range(0, 3_000, 1, 7).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.col("id")).alias("k"))
    slots = number_slots(assign_shards(rows, "k", 4)).collect()
    for shard, n in Counter(r.shard for r in slots).items():
        assert sorted(r.slot for r in slots if r.shard == shard) == list(range(n))
    assert number_slots(assign_shards(rows.limit(0), "k", 4)).count() == 0


def test_documents_with_null_and_empty_texts(spark, tmp_path):
    rows = [(1, "é", "x"), (2, None, "x"), (3, "", "x"), (3, "", "x"), (None, "abc", None)]
    spark.createDataFrame(rows, "doc_id long, text string, slot string").write.parquet(f"{tmp_path}/documents.parquet")
    out = document_shards(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in out) == [
        (0, 4, zlib.crc32(b"abc")), (1, 3, zlib.crc32("é".encode())), (2, 1, 0), (3, 1, 0), (3, 1, 0)]
    assert all(r.grown_shard in (r.shard, 16) for r in out)
