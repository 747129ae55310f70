"""Quality rules with an isolation forest over their statistics.

Fixed rules fail texts that are too short or repeat themselves. For the others,
trees of random splits over the same statistics tell how easily a text is set
apart: odd texts leave the others after few splits. How many good texts lie in
each part of a tree, and the limit, come from all labelled rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import read_corpus

MIN_WORDS = 50
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
# A tree has HEIGHT levels of splits. Its paths are as long as if it held LEAVES texts, whatever their real number.
TREES, HEIGHT = 100, 8
LEAVES = 1 << HEIGHT
# Share of the texts marked good that the forest may reject.
GOOD_LOST = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FACTS = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, features array<double>"


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """The counts the fixed rules use, of a whole text; all 0 for a null text.

    Words, their characters, symbols, lines equal to an earlier one, and words
    in three-word windows that occur twice or more.
    """
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8", "surrogatepass").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    windows, repeated = list(zip(words, words[1:], words[2:])), 0
    if len(set(windows)) < len(windows):
        count, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if count[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def base_failed(n_words: np.ndarray, n_repeat_words: np.ndarray) -> np.ndarray:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > 50 * n_words)


def forest_features(texts: pd.Series, counts: np.ndarray) -> np.ndarray:
    """Rates for the forest: word length, variety of words, symbols, words equal to the one before, capitals.

    Repeated lines and windows are left to the fixed rules: good texts have some.
    """
    more = []
    for text in texts:
        words = (text or "").split()
        same = sum(a == b for a, b in zip(words, words[1:]))
        capitals = sum(map(str.isupper, chain.from_iterable(w[1:2] for w in words)))
        more.append((same, capitals, len(set(words))))
    same, capitals, distinct = np.array(more, dtype=float).reshape(-1, 3).T
    words, chars, symbols = counts.T[:3].astype(float)
    size = np.maximum(words, 1)
    rare = np.sqrt(np.stack([symbols, same, capitals]) / size)  # the root spreads small rates
    return np.stack([chars / size, distinct / np.sqrt(size), *rare], axis=1)


class IsolationForest:
    """Trees of random splits over a box around all known texts, weighed with the good ones.

    Each statistic counts by how far it lies from the middle of the good texts,
    in units of their own spread and on a log scale. Splits are drawn over the whole box of a node, not only where texts lie.
    Regions without good texts are therefore cut off after few splits, and what
    falls there has a short path.
    """

    def __init__(self, middle: np.ndarray, spread: np.ndarray, box: np.ndarray, trees: int = TREES, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.middle, self.spread = middle, spread
        # The node n of a tree has the children 2n and 2n + 1; the root is 1.
        self.feature, self.limit = np.zeros((trees, LEAVES), "i8"), np.zeros((trees, LEAVES))
        low, high = np.zeros((trees, 1, len(box))), np.tile(box, (trees, 1, 1))
        for level in range(HEIGHT):
            nodes = slice(1 << level, 2 << level)
            feature = np.argmax(draw.random(low.shape) * (high > low), axis=2)
            split = np.arange(len(box)) == feature[..., None]
            limit = np.where(split, draw.uniform(low, high), 0).sum(axis=2)
            self.feature[:, nodes], self.limit[:, nodes] = feature, limit
            below, above = np.where(split, limit[..., None], high), np.where(split, limit[..., None], low)
            low = np.stack([low, above], axis=2).reshape(trees, -1, len(box))
            high = np.stack([below, high], axis=2).reshape(trees, -1, len(box))
        self.paths = np.zeros((trees, LEAVES))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row in each tree, numbered from 0."""
        rows, tree = np.log1p(np.abs(rows - self.middle) / self.spread), np.arange(len(self.feature))
        node, row = np.ones((len(rows), len(tree)), "i8"), np.arange(len(rows))[:, None]
        for _ in range(HEIGHT):
            node = 2 * node + (rows[row, self.feature[tree, node]] > self.limit[tree, node])
        return node - LEAVES

    def weigh(self, good: np.ndarray) -> None:
        """Set the length of each path from the number of good texts in each leaf; it ends where a text is alone."""
        share = good * (LEAVES / max(1, good[0].sum()))
        sizes = np.arange(1, LEAVES + 1)
        # Average depth at which a search in a random tree of so many texts ends.
        usual = 2 * np.cumsum(1 / sizes) - 2 / sizes - 2 * (sizes - 1) / sizes
        self.paths = HEIGHT + np.interp(share, sizes, usual)
        for level in reversed(range(HEIGHT)):
            width = LEAVES >> level
            inside = np.repeat(share.reshape(len(share), -1, width).sum(axis=2), width, axis=1)
            self.paths = np.where(inside <= 1, level, self.paths)

    def depth(self, rows: np.ndarray) -> np.ndarray:
        """Average path length of each row."""
        return self.paths[np.arange(len(self.paths)), self.leaves(rows)].mean(axis=1)


def text_facts(text: Column) -> Column:
    """The rule counts of a text, whether the fixed rules fail it, and its statistics for the forest."""

    @F.pandas_udf(FACTS)
    def of(texts: pd.Series) -> pd.DataFrame:
        counts = np.array([rule_counts(t) for t in texts], dtype=np.int64).reshape(-1, len(COUNTS))
        facts = pd.DataFrame(counts, columns=COUNTS)
        facts["base_failed"] = base_failed(counts[:, 0], counts[:, 4])
        facts["features"] = list(forest_features(texts, counts))
        return facts

    return of(text)


def path_length(features: Column, forest) -> Column:
    """How many splits of a broadcast forest set a text apart, on average."""

    @F.pandas_udf("double")
    def depth(rows: pd.Series) -> pd.Series:
        return pd.Series(forest.value.depth(np.stack(rows.to_numpy())) if len(rows) else [], dtype=float)

    return depth(features)


def _quantiles(rows: DataFrame, values: Column, share: float) -> np.ndarray:
    """For each place of the arrays ``values``, the value that ``share`` of all rows do not exceed.

    Rows are counted by value to a thousandth of it, so few numbers reach the driver.
    """
    step = F.round(F.log1p(F.col("value") * 1000) * 1000).cast("long").alias("step")
    counts = rows.select(F.posexplode(values).alias("place", "value")).groupBy("place", step).count().toPandas()
    found = []
    for _, of_place in counts.sort_values(["place", "step"]).groupby("place"):
        reached = of_place["count"].cumsum().to_numpy()
        found.append(of_place["step"].iloc[np.searchsorted(reached, share * reached[-1])])
    return np.expm1(np.array(found) / 1000) / 1000


def _good_by_leaf(good: DataFrame, forest: IsolationForest) -> np.ndarray:
    """The number of good texts in each leaf of each tree."""
    size = forest.paths.size

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, "i8")
        for batch in filter(len, batches):
            leaves = forest.leaves(np.stack(batch["features"].to_numpy())) + np.arange(0, size, LEAVES)
            total += np.bincount(leaves.ravel(), minlength=size)
        leaf = np.flatnonzero(total)
        yield pd.DataFrame({"leaf": leaf, "n": total[leaf]})

    counts = good.select("features").mapInPandas(count, "leaf long, n long").groupBy("leaf").agg(F.sum("n").alias("n")).toPandas()
    return np.bincount(counts["leaf"], counts["n"], size).reshape(forest.paths.shape)


def fit_forest(facts: DataFrame, labels: DataFrame, label: str = "quality",
               good_lost: float = GOOD_LOST) -> tuple[IsolationForest | None, float]:
    """A forest of all labelled texts that pass the fixed rules, and the shortest path that a kept text has.

    ``facts`` has a doc_id and the columns of ``text_facts``. The limit divides
    the texts marked good from the others as well as it can, but costs no more
    than ``good_lost`` of the good ones. Without labelled texts on both sides
    nothing is rejected; without good ones there is no forest.
    """
    marks = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg((F.min(label) > 0).alias("good"))
    # One text for each key, so that a key that very many rows share adds one row.
    texts = facts.where("not base_failed").groupBy("doc_id").agg(F.min("features").alias("features"))
    known = texts.join(marks, "doc_id").select("features", "good").checkpoint()
    good = known.where("good")
    if good.isEmpty():
        return None, 0.0
    features = F.col("features")
    middle = _quantiles(good, features, 0.5)
    away = F.zip_with(features, F.lit(middle.tolist()), lambda x, m: F.abs(x - m))
    spread = _quantiles(good, away, 0.99) + 0.02
    # A few extreme rows do not stretch the box; what lies outside counts as its edge.
    box = _quantiles(known, F.zip_with(away, F.lit(spread.tolist()), lambda x, s: F.log1p(x / s)), 0.998)
    forest = IsolationForest(middle, spread, box)
    forest.weigh(_good_by_leaf(good, forest))
    depth = F.round(path_length(features, known.sparkSession.sparkContext.broadcast(forest)), 3)
    counts = known.groupBy(depth.alias("depth")).agg(
        F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).toPandas().sort_values("depth")
    return forest, best_limit(*counts[["depth", "good", "bad"]].to_numpy(dtype=float).T, good_lost)


def best_limit(depths: np.ndarray, good: np.ndarray, bad: np.ndarray, good_lost: float) -> float:
    """The limit below which the most bad texts lie for the good ones lost, within ``good_lost``; 0 without bad ones.

    ``depths`` rise; ``good`` and ``bad`` are the numbers of texts at each.
    """
    if not bad.sum():
        return 0.0
    limits = np.r_[depths[0], (depths[1:] + depths[:-1]) / 2]
    lost, caught = ((np.cumsum(n) - n) / n.sum() for n in (good, bad))
    best = int(np.argmax(np.where(lost <= good_lost, caught - lost, -1)))
    return float(limits[best]) if best else 0.0


def document_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule counts of every document, whether the fixed rules fail it, and whether it is kept."""
    docs = read_corpus(spark, base_dir, "documents")
    facts = docs.select("doc_id", text_facts(F.col("text")).alias("facts")).select("doc_id", "facts.*").checkpoint()
    forest, limit = fit_forest(facts, read_corpus(spark, base_dir, "labels"))
    depth = F.lit(float("inf")) if forest is None else path_length(F.col("features"), spark.sparkContext.broadcast(forest))
    judged = facts.withColumn("depth", depth)
    return judged.select("doc_id", *COUNTS, "base_failed", "depth", (~F.col("base_failed") & (F.col("depth") >= limit)).alias("kept"))
