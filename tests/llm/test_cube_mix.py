"""Targets against a step-by-step version, and how near the mix comes to them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.cube_mix import balanced_choice, document_mix, mix_sources, settle, settle_all, source_targets


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight, fix what is over its limit, share the rest again."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, free, left = {}, set(sizes), sum(sizes.values())
    while free:
        share = left / sum(weight[s] for s in free)
        over = {s for s in free if share * weight[s] > most * sizes[s]}
        if not over:
            return target | {s: share * weight[s] for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500}, {"a": 1, "b": 1, "c": 900, "d": 2, None: 50, "é": 0}, {"x": 7}, {None: 3, "A": 100}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, size long")
    found = {r.source: r.target for r in source_targets(rows).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_settling_keeps_both_sums():
    draw = random.Random(1)
    sizes = [float(draw.choice([0, 5, 5, 70, 3000, draw.randint(1, 900)])) for _ in range(3000)]
    chances = [draw.choice([0.0, 1.0, draw.random()]) for _ in sizes]
    settled = settle(chances, sizes, draw)
    assert sum(0 < c < 1 for c in settled) <= 2
    assert sum(settled) == pytest.approx(sum(chances), abs=1e-3)
    assert sum(map(float.__mul__, settled, sizes)) == pytest.approx(sum(map(float.__mul__, chances, sizes)), rel=1e-6)


def test_a_long_text_is_made_up_for():
    for seed in range(20):
        draw = random.Random(seed)
        sizes = [float(draw.randint(100, 600)) for _ in range(49)] + [6000.0]
        draw.shuffle(sizes)
        taken = settle_all([0.3] * 50, sizes, draw)
        assert set(taken) == {0.0, 1.0}
        assert sum(map(float.__mul__, taken, sizes)) == pytest.approx(0.3 * sum(sizes), rel=0.02)


def test_chances_are_kept_on_average():
    taken = Counter()
    for seed in range(4000):
        for unit, chance in enumerate(settle([0.2, 0.5, 0.7, 0.6], [10.0, 30.0, 20.0, 20.0], random.Random(seed))):
            taken[unit] += chance
    assert [taken[u] / 4000 for u in range(4)] == pytest.approx([0.2, 0.5, 0.7, 0.6], abs=0.03)


def test_blocks_settle_to_one_rest(spark):
    units = spark.range(5000).select(
        F.xxhash64("id").alias("key_a"), F.xxhash64("id", "id").alias("key_b"), (F.col("id") % 7 == 0).cast("int").alias("stratum"),
        (F.col("id") % 97 + 1).cast("double").alias("size"), F.lit(0.37).alias("chance"))
    for r in balanced_choice(units, 5000, block_rows=60).groupBy("stratum").agg(
            F.sum(F.col("chance") * F.col("size")).alias("taken"), F.sum(F.col("size") * 0.37).alias("want"),
            F.count("*").alias("n"), F.min("chance").alias("least"), F.max("chance").alias("most")).collect():
        assert abs(r.taken - r.want) < 97 and (r.least, r.most) == (0, 1) and r.n in (715, 4285)


def test_mix_of_documents(spark, tmp_path):
    draw = random.Random(5)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    rows += [(77, "same text of a hot key", "a")] * 300 + [(5, None, "empty"), (None, "", "b"), (None, "x\x0by", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("n", F.lit(1))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = document_mix(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id or -1, r.size) for r in found) == sorted((i or -1, len((t or "").split())) for i, t, _ in rows)
    assert all(r.taken % r.size == 0 and r.taken <= 3 * r.size if r.size else r.taken == 0 for r in found)
    for size, target in {(r.source_size, r.target) for r in found}:
        assert abs(sum(r.taken for r in found if r.source_size == size) - target) <= 60
    assert sorted(map(str, found)) == sorted(map(str, document_mix(spark, str(tmp_path)).collect()))
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    for source, target in plain_targets(dict(sizes)).items():
        assert abs(words[source] - target) <= 60
    assert mix_sources(docs.limit(0)).count() == 0
