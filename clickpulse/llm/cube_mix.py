"""Mixing sources to target weights by balanced sampling with the cube method.

A source that gets 1.3 times its size takes every document once and one more
copy of some, each with a chance of 0.3. The cube method settles these chances:
it moves them along directions that change neither the sum of the words nor
that of the documents, until each is 0 or 1. Blocks of documents are settled in
parallel. Each leaves at most two open chances, which blocks of the next level
settle, until one small rest per source is rounded to the nearest totals.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import broadcast_if_small, content_keys, fresh, read_corpus

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_ROWS = 4096
LANDING_ROWS = 12
WORD = r"[^\x20\x09-\x0D]+"
EDGE = 1e-9


def text_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(rows: DataFrame, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """(source, stratum, source_size, target) from rows of (source, size).

    The weights repeat over the sources in code point order, null last. The
    targets share the sum of all sizes by weight. None goes over ``most`` times
    its source; the excess goes to the others by weight. Sources fill up in the
    order of size over weight, so sums over that order give the final share.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("stratum", nth).withColumn("weight", pick)
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "stratum")
    earlier, all_rows = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    full_size = F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * most
    full_weight = F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = ranked.withColumn("share", (F.sum("source_size").over(all_rows) - full_size)
                               / (F.sum("weight").over(all_rows) - full_weight))
    fits = F.when(F.col("share") * F.col("weight") <= most * F.col("source_size"), F.col("share"))
    # The first source that does not fill up sets the share of it and of all after it.
    first = F.first(fits, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(first * F.col("weight"), F.lit(float(most)) * F.col("source_size"))
    return shares.select("source", "stratum", "source_size", "rows", target.alias("target"))


def settle(chances: list[float], sizes: list[float], draw: random.Random) -> list[float]:
    """Move the chances until at most two lie between 0 and 1, keeping their sum and that of chance times size."""
    chances, active = list(chances), []
    for unit, chance in enumerate(chances):
        if EDGE < chance < 1 - EDGE:
            active.append(unit)
        while len(active) == 3 or len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            a, b = (sizes[u] for u in active[:2])
            # Orthogonal to the sizes and to (1, 1, 1); equal sizes swap chances in pairs.
            way = (1.0, -1.0)
            if len(active) == 3 and a != b:
                c = sizes[active[2]]
                way = (b - c, c - a, a - b)
            up = min((1 - chances[u]) / w if w > 0 else chances[u] / -w for u, w in zip(active, way) if w)
            down = min(chances[u] / w if w > 0 else (1 - chances[u]) / -w for u, w in zip(active, way) if w)
            move = up if draw.random() * (up + down) < down else -down
            for u, w in zip(active, way):
                value = chances[u] + move * w
                chances[u] = 0.0 if value < EDGE else 1.0 if value > 1 - EDGE else value
            active = [u for u in active if 0 < chances[u] < 1]
    return chances


def land(chances: list[float], sizes: list[float]) -> list[float]:
    """Round the last open chances so that the words, and less strictly the documents, stay nearest to their sums."""
    unset = [u for u, c in enumerate(chances) if EDGE < c < 1 - EDGE]
    settled = [float(round(c)) for c in chances]
    if unset:
        chance, size = (np.array([values[u] for u in unset]) for values in (chances, sizes))
        picks = np.arange(1 << len(unset))[:, None] >> np.arange(len(unset)) & 1
        words, documents = np.abs(picks @ size - chance @ size), np.abs(picks.sum(axis=1) - chance.sum())
        for u, pick in zip(unset, picks[np.argmin(words + documents * size.mean() / 100)]):
            settled[u] = float(pick)
    return settled


def settle_all(chances: list[float], sizes: list[float], draw: random.Random) -> list[float]:
    """Move all chances to 0 or 1. The last few are kept for the landing, where they make up for a long text."""
    unset = [u for u, c in enumerate(chances) if EDGE < c < 1 - EDGE]
    cut = unset[-LANDING_ROWS] if len(unset) > LANDING_ROWS else 0
    return land(settle(chances[:cut], sizes[:cut], draw) + chances[cut:], sizes)


def _settled_block(seed: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def settled(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["key_a", "key_b"])
        draw = random.Random(f"{seed} {level} {block['key_a'].iloc[0]} {block['stratum'].iloc[0]}")
        sizes = block["size"].tolist()
        return block.assign(chance=(settle_all if last else settle)(block["chance"].tolist(), sizes, draw))

    return settled


def balanced_choice(units: DataFrame, most_rows: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Set ``chance`` to 0 or 1 for each unit (key_a, key_b, stratum, size, chance).

    ``most_rows`` is the number of units of the largest stratum. The keys decide
    the block, the order and the draws, so a rerun chooses alike.
    """
    blocks = max(1, -(-most_rows // block_rows))
    schema = "key_a long, key_b long, stratum int, size double, chance double"
    rows, settled = units.select(*[F.col(c.split()[0]).cast(c.split()[1]) for c in schema.split(", ")]), None
    level = 0
    while True:
        last = blocks == 1
        done = rows.groupBy("stratum", F.pmod("key_b", F.lit(blocks)).alias("block")).applyInPandas(
            _settled_block(seed, level, last), schema)
        done = done.checkpoint()
        closed = done if last else done.where("chance in (0, 1)")
        settled = closed if settled is None else settled.union(closed)
        if last:
            return settled
        # Two open units at most come from each block.
        rows, blocks, level = done.where("chance not in (0, 1)"), max(1, -(-2 * blocks // block_rows)), level + 1


def copies(rows: DataFrame, seed: int = 0, weights: tuple = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each row of (key_a, key_b, source, size).

    Rows with equal keys are one unit of n rows. Returns (key_a, key_b, n,
    every, extra, source_size, target): each of the n rows is taken ``every``
    times, and ``extra`` of them once more.
    """
    units = rows.groupBy("key_a", "key_b").agg(
        F.first("source").alias("source"), F.first("size").alias("size"), F.count("*").alias("n")).checkpoint()
    targets = source_targets(units.select("source", (F.col("size") * F.col("n")).alias("size")), weights, most)
    targets = targets.checkpoint()
    most_rows = targets.agg(F.max("rows")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = units.withColumnRenamed("source", "unit_source").join(
        broadcast_if_small(targets), F.col("unit_source").eqNullSafe(F.col("source")))
    units = units.withColumn("every", F.floor(rate)).withColumn("more", (rate - F.col("every")) * F.col("n"))
    chance = F.col("more") - F.floor("more")
    chosen = balanced_choice(units.select("key_a", "key_b", "stratum", "size", chance.alias("chance")), most_rows, seed)
    extra = (F.floor("more") + F.col("chance")).cast("long").alias("extra")
    return units.join(chosen.select("key_a", "key_b", "chance"), ["key_a", "key_b"]).select(
        "key_a", "key_b", "n", "every", extra, "source_size", "target")


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", seed: int = 0) -> DataFrame:
    """``docs`` as the mix takes them: rows are left out or repeated, up to three times each.

    Every source's words come near its target. Null is a source like any other,
    and a source without words is left out. Columns stay as they are.
    """
    keys = content_keys(docs)
    names = [fresh(docs, "content_a"), fresh(docs, "content_b")]
    rows = docs.select(keys[0].alias("key_a"), keys[1].alias("key_b"), F.col(source).alias("source"),
                       text_words(F.col(text)).alias("size"))
    total = F.col("n") * F.col("every") + F.col("extra")
    taken = copies(rows, seed).select(F.col("key_a").alias(names[0]), F.col("key_b").alias(names[1]),
                                      F.struct("n", total.alias("total")).alias("taken"))
    taken = taken.where("taken.total > 0")
    count = fresh(docs, "taken_")
    found = docs.select("*", *keys).join(taken.withColumnRenamed("taken", count), names)
    # Of rows that are equal in every column, the nth takes its part of their copies.
    nth = F.row_number().over(Window.partitionBy(*names).orderBy(*names)) - 1
    own = F.floor((F.col(count)["total"] + F.col(count)["n"] - 1 - nth) / F.col(count)["n"])
    repeats = fresh(found, "repeats_")
    return (found.withColumn(repeats, own).where(F.col(repeats) > 0)
            .withColumn(repeats, F.explode(F.sequence(F.lit(1), F.col(repeats)))).select(*docs.columns))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "source", text_words(F.col("text")).alias("size"))
    keys = [k.alias(n) for k, n in zip(content_keys(docs), ("key_a", "key_b"))]
    docs = docs.select("*", *keys).checkpoint()
    units = docs.groupBy("key_a", "key_b").agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"))
    taken = units.join(copies(docs), ["key_a", "key_b"])
    taken = taken.withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
    times = F.col("every") + F.when(F.col("nth") <= F.col("extra"), 1).otherwise(0)
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken"))
