"""Text quality as a sparse ensemble of rules over text statistics.

Small trees are grown on labelled texts. Every path from a root is a rule: a
conjunction of limits on statistics. A logistic model with an absolute-value
penalty weighs the rules and drops most of them. What is left becomes one
column expression, so scoring is plain Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import fold, read_corpus

# Labelled rows the model learns from, at most; taken in the order of their key's hash.
TRAINING_ROWS = 8_000
HELD_OUT_FOLD = 2
ACCEPTED = 0.7
# Added to the words of a text, so that one odd mark does not condemn a short text.
FEW_WORDS = 5

Rule = tuple[tuple[str, bool, float], ...]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used and wherever a filter moves it."""
    return F.transform(F.array(value), use)[0]


def text_statistics(text: Column) -> dict[str, Column]:
    """The counts behind the rules. A null text counts as empty; all are 0 for it."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    spaced = text
    for space in "\n\t\r":
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    words = F.split(spaced, " ")  # one part more than there are spaces
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)
    return {
        "characters": F.length(text),
        "capitals": count(r"\p{Lu}+"),
        "digits": count("[0-9]+"),
        "marks": count(r"""[^\p{L}\p{M}\p{N}\s.,;:'"()\-]+"""),
        "word_counts": _once(words, lambda w: F.struct(
            (F.size(w) - 1).alias("spaces"), F.size(F.array_remove(w, "")).alias("all"),
            F.size(F.array_distinct(w)).alias("distinct"))),
        "echoes": F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))")),
        "line_counts": _once(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))),
    }


def rule_features(text: Column) -> Column:
    """A struct of the rates that rules compare with a limit."""

    def rate(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    def rates(c: Column) -> Column:
        words, lines = c["word_counts"], c["line_counts"]
        found = {
            "words": words["all"],
            "word_length": rate(c["characters"] - words["spaces"], words["all"]),
            "capitals": rate(c["capitals"], c["characters"]),
            "digits": rate(c["digits"], c["characters"]),
            "marks": c["marks"] / (words["all"] + FEW_WORDS),
            "variety": rate(words["distinct"], F.sqrt(words["all"].cast("double"))),
            "echoes": c["echoes"] / (words["all"] + FEW_WORDS),
            "line_words": rate(words["all"], lines["all"]),
            "repeated_lines": rate(lines["all"] - lines["distinct"], lines["all"]),
        }
        return F.struct(*[x.cast("double").alias(k) for k, x in found.items()])

    return _once(F.struct(*[c.alias(k) for k, c in text_statistics(text).items()]), rates)


def _tree_rules(x: np.ndarray, y: np.ndarray, names: list[str], depth: int, path: Rule, draw: np.random.Generator,
                least: int = 15) -> list[Rule]:
    """The paths of a tree that splits where the squared error falls most, over some of the features."""
    if depth == 0 or len(y) < 2 * least or y.min() == y.max():
        return []
    best = (1e-9, 0, 0.0)
    for feature in draw.choice(len(names), size=max(1, len(names) * 2 // 3), replace=False):
        order = np.argsort(x[:, feature], kind="stable")
        value, label = x[order, feature], np.cumsum(y[order])
        size = np.arange(1, len(y))
        gain = label[:-1] ** 2 / size + (label[-1] - label[:-1]) ** 2 / (len(y) - size) - label[-1] ** 2 / len(y)
        allowed = (value[1:] > value[:-1]) & (size >= least) & (len(y) - size >= least)
        if allowed.any():
            at = int(np.argmax(np.where(allowed, gain, -1)))
            if gain[at] > best[0]:
                best = (gain[at], int(feature), float((value[at] + value[at + 1]) / 2))
    gain, feature, limit = best
    if gain <= 1e-9:
        return []
    above = x[:, feature] > limit
    rules = []
    for side in (False, True):
        rule = (*path, (names[feature], side, limit))
        rows = above == side
        rules += [rule, *_tree_rules(x[rows], y[rows], names, depth - 1, rule, draw, least)]
    return rules


def _holds(rule: Rule, x: np.ndarray, names: list[str]) -> np.ndarray:
    return np.all([(x[:, names.index(name)] > limit) == above for name, above, limit in rule], axis=0)


def _lasso(holds: np.ndarray, y: np.ndarray, penalty: float, steps: int = 600) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an absolute-value penalty, by accelerated proximal steps."""
    rows, rules = holds.shape
    design = np.c_[np.ones(rows), holds]
    weight = ahead = np.zeros(rules + 1)
    rate, speed = 4 * rows / np.linalg.norm(design, 2) ** 2, 1.0
    for _ in range(steps):
        slope = design.T @ (1 / (1 + np.exp(-design @ ahead)) - y) / rows
        new = ahead - rate * slope
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - rate * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * speed * speed)) / 2
        ahead = new + (speed - 1) / faster * (new - weight)
        weight, speed = new, faster
    return float(weight[0]), weight[1:]


@dataclass
class RuleEnsemble:
    """A score from 0 to 1: the logistic function of the weights of the rules that hold."""

    intercept: float
    rules: list[tuple[float, Rule]]

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, names: list[str], trees: int = 24, depth: int = 3,
            penalty: float = 0.0005, seed: int = 0) -> RuleEnsemble:
        """Learn from statistics ``x`` and labels ``y`` of 0 and 1. One label, or none, gives a constant score."""
        if len(y) == 0 or y.min() == y.max():
            return cls(0.0 if len(y) == 0 else 12.0 * (2 * float(y[0]) - 1), [])
        draw, found = np.random.default_rng(seed), {}
        for _ in range(trees):
            rows = draw.choice(len(y), size=len(y) // 2 + 1, replace=False)
            for rule in _tree_rules(x[rows], y[rows].astype(float), names, depth, (), draw):
                found.setdefault(_holds(rule, x, names).tobytes(), rule)  # rules that hold for the same rows are one
        rules = list(found.values())
        intercept, weights = _lasso(np.array([_holds(r, x, names) for r in rules], dtype=float).reshape(-1, len(y)).T, y, penalty)
        return cls(intercept, [(float(w), r) for w, r in zip(weights, rules) if w])

    def score(self, text: Column) -> Column:
        return _once(rule_features(text), self._score)

    def _score(self, features: Column) -> Column:
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            holds = F.lit(True)
            for name, above, limit in rule:
                holds = holds & (features[name] > limit if above else features[name] <= limit)
            total = total + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", most_rows: int = TRAINING_ROWS) -> RuleEnsemble:
    """Learn from the labelled rows outside the held-out fold, ``most_rows`` of them at most.

    Null labels do not count, and of keys with several labels the least does.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
    known = known.select("doc_id", F.col(label).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_rows)
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    # One text for each key, so that a key that very many rows share adds one row.
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = rows.select("label", rule_features(F.col("text")).alias("features")).select("label", "features.*")
    table = np.array(rows.collect(), dtype=float).reshape(-1, len(rows.columns))
    table = table[np.lexsort(table.T)]  # the model does not depend on the order of the rows
    return RuleEnsemble.fit(table[:, 1:], table[:, 0], rows.columns[1:])


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose score is below the accepted one; without labels, all stay."""
    model = fit_quality(docs, labels)
    if not model.rules and model.intercept >= 0:
        return docs
    return docs.where(model.score(F.col("text")) >= ACCEPTED)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_corpus(spark, base_dir, "labels"))
    held_out = fold(F.col("doc_id")) == HELD_OUT_FOLD
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).select(
        "doc_id", "held_out", "score", F.when(F.col("score") >= ACCEPTED, 1).otherwise(0).alias("predicted"))
