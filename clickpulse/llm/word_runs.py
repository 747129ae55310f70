"""Periodic runs of words: stretches that repeat one phrase many times over.

All suffixes of a text are sorted by their words. Neighbours in that order are
then united from the longest common beginning to the shortest. Each united set
keeps its positions in order, and two positions that become neighbours start a
run where their common beginning reaches far enough beyond their distance.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.llm.columns import fresh

# A run holds its period at least so many times, and at least so many words.
REPEATS = 4
LEAST_WORDS = 6
# Words whose suffixes are sorted together; a longer text is sorted alone.
WORDS_AT_ONCE = 500_000
# An ordered set of positions is cut where a part grows beyond this.
PART = 2_000


class Positions:
    """An ordered set of positions, in parts that stay short, so that adding one never moves many."""

    def __init__(self, position: int):
        self.parts, self.ends, self.size = [[position]], [position], 1

    def __iter__(self) -> Iterator[int]:
        for part in self.parts:
            yield from part

    def add(self, position: int) -> tuple[int | None, int | None]:
        """Add a position; its neighbours on both sides."""
        at = min(bisect_left(self.ends, position), len(self.ends) - 1)
        part = self.parts[at]
        i = bisect_left(part, position)
        before = part[i - 1] if i else self.ends[at - 1] if at else None
        after = part[i] if i < len(part) else None
        part.insert(i, position)
        self.ends[at] = part[-1]
        self.size += 1
        if len(part) > PART:
            half = len(part) // 2
            self.parts[at:at + 1] = [part[:half], part[half:]]
            self.ends[at:at + 1] = [part[half - 1], part[-1]]
        return before, after


def _classes(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by two keys, and for each place in it where its class by the first and by both keys starts."""
    order = np.lexsort((second, first))
    first, second = first[order], second[order]
    by_first = np.r_[True, first[1:] != first[:-1]]
    by_both = by_first | np.r_[True, second[1:] != second[:-1]]
    return order, *(np.flatnonzero(starts)[np.cumsum(starts) - 1] for starts in (by_first, by_both))


def suffix_order(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in the order of their suffixes, and how many words each has in common with the next one.

    ``ends`` holds, for each position, where its text ends; texts have nothing in common.
    """
    # Equal ranks mean equal first words: one of them, then two, four and so on.
    order, _, starts = _classes(ends, words)
    rank = np.empty(len(words), "i8")
    rank[order] = starts
    levels, length = [rank], 1
    while True:
        same = np.flatnonzero(np.bincount(rank, minlength=len(rank))[rank] > 1)
        if not len(same):
            break
        # A suffix that ends here comes first, and no other of its class can end at the same place.
        behind = np.where(same + length < ends[same], rank[np.minimum(same + length, len(rank) - 1)], -1)
        order, old, new = _classes(rank[same], behind)
        rank = rank.copy()
        rank[same[order]] += new - old
        levels.append(rank)
        length *= 2
    order = np.argsort(rank)
    left, right, common = order[:-1].copy(), order[1:].copy(), np.zeros(len(order) - 1, "i8")
    for step in reversed(range(len(levels))):
        inside = np.flatnonzero((left < ends[order[:-1]]) & (right < ends[order[1:]]))
        same = inside[levels[step][left[inside]] == levels[step][right[inside]]]
        for moved in (left, right, common):
            moved[same] += 1 << step
    return order, common


def find_runs(words: np.ndarray, ends: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of all runs in texts that lie one after another, sorted."""
    if len(words) < 2:
        return []
    order, common = suffix_order(words, ends)
    least = min(max((REPEATS - 1) * period, LEAST_WORDS - period) for period in range(1, LEAST_WORDS + 1))
    links = np.flatnonzero(common >= least)
    links = links[np.argsort(-common[links], kind="stable")]
    root, sets, periods = {}, {}, {}

    def find(i: int) -> int:
        while (up := root.setdefault(i, i)) != i:
            root[i] = i = root[up]
        return i

    def meet(left: int, right: int, shared: int) -> None:
        period, end = right - left, right + shared
        if ((REPEATS - 1) * period <= shared and end - left >= LEAST_WORDS
                and (left == 0 or ends[left - 1] != ends[left] or words[left - 1] != words[right - 1])):
            # Multiples of the smallest period reach equally far.
            periods[left, end] = min(period, periods.get((left, end), period))

    for at, shared in zip(links.tolist(), common[links].tolist()):
        small, large = find(at), find(at + 1)
        ours, theirs = (sets.pop(i, None) or Positions(int(order[i])) for i in (small, large))
        if ours.size > theirs.size:
            small, large, ours, theirs = large, small, theirs, ours
        last = None
        for position in ours:
            before, after = theirs.add(position)
            # Neighbours from the same side have more in common than these, and have met before.
            if before is not None and before != last:
                meet(before, position, shared)
            if after is not None:
                meet(position, after, shared)
            last = position
        root[small], sets[large] = large, theirs
    return sorted((start, end, period) for (start, end), period in periods.items())


def _strongest(runs: list[tuple[int, int, int]]) -> int | None:
    """The place of the run that repeats its period most often; of equal ones the first."""
    return max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i)) if runs else None


def _results(texts: list[list[bytes]]) -> Iterator[tuple]:
    """(runs, place of the strongest, text without repeats) for texts given as words."""
    numbers = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], "i8")
    sizes = np.array([len(text) for text in texts])
    stops = np.cumsum(sizes)
    runs = find_runs(words, np.repeat(stops, sizes))
    begins = np.array([start for start, _, _ in runs], "i8")
    for text, stop in zip(texts, stops):
        first = stop - len(text)
        own = [(int(start - first), int(end - start), int(period))
               for start, end, period in runs[bisect_left(begins, first):bisect_left(begins, stop)]]
        own.sort(key=lambda run: (run[0], run[2]))
        if own:
            depth = np.zeros(len(text) + 1, "i8")
            for start, length, period in own:
                depth[start + period] += 1
                depth[start + length] -= 1
            text = [text[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
        yield ([{"start": start, "length": length, "period": period} for start, length, period in own],
               _strongest(own), b" ".join(text))


def _runs_column(text: Column) -> Column:
    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, strongest int, collapsed binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, held, size = [], [], 0
            for text in texts:
                held.append((text or b"").split())
                size += len(held[-1])
                if size >= WORDS_AT_ONCE:
                    rows.extend(_results(held))
                    held, size = [], 0
            rows.extend(_results(held) if held else [])
            frame = pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])
            yield frame.astype({"strongest": "Int32"})

    return of(text.cast("binary"))


def with_word_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the periodic runs of each text, and the text without their repeats.

    Words end at ASCII white space and are numbered from 0. A run is a longest
    stretch of at least LEAST_WORDS words in which words one period apart are
    equal and which holds its smallest period at least REPEATS times. New columns:

    - ``runs``: (start, length, period) of each run, by start and period
    - ``strongest``: the run with the greatest length for its period, null without runs
    - ``collapsed``: the words, joined by one space, without what follows the first period of each run

    They take the place of columns with these names. A text without words, or
    null, has no runs and collapses to the empty text.
    """
    result = fresh(docs, "word_runs")
    found = docs.withColumn(result, _runs_column(F.col(text)))
    return found.withColumns({
        "runs": F.col(result)["runs"], "strongest": F.get(F.col(result)["runs"], F.col(result)["strongest"]),
        "collapsed": F.col(result)["collapsed"].cast("string")}).drop(result)


def run_digests(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): how many runs it has, its strongest run, and digests of runs and collapsed text."""
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    return with_word_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
