"""Benchmark passages in training texts, found through an FM-index of each shard of texts.

Words that no benchmark item has end a run: no phrase can cross them. The runs
of a shard form one string of word numbers. Its suffixes are sorted, the words
before them are kept in a wavelet matrix, and each phrase is searched backward,
all phrases at once. Matches are located by walking back to sampled positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import fresh, read_corpus

WINDOW_WORDS = 13
# Words in one index; a longer text has an index of its own.
SHARD_WORDS = 1 << 20
# Item text held by the driver and sent to the tasks at once; more items take more passes.
BLOCK_BYTES = 32 << 20
SAMPLE_EVERY = 8

# Bytes that end a word: ASCII other than digits and lower-case letters.
_TO_SPACE = bytes(b if b >= 0x80 or chr(b).isdigit() or "a" <= chr(b) <= "z" else 32 for b in range(256))

HITS = "n_words long, items array<string>, spans array<struct<start:int,end:int>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-case words of ASCII letters, digits and any other characters; none for a null text."""
    return (text or b"").lower().translate(_TO_SPACE).split()


class PhraseSet:
    """The distinct windows of benchmark items, as rows of word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners.setdefault(tuple(ids[at:at + window]), set()).update(() if item is None else (item,))
        self.owners = [sorted(o) for o in owners.values()]
        self.lengths = np.array([len(p) for p in owners], dtype=np.int64)
        self.words = np.zeros((len(owners), window), dtype=np.int64)
        for row, phrase in zip(self.words, owners):
            row[window - len(phrase):] = phrase  # searched from the right


class FmIndex:
    """An FM-index of a string of word numbers in which 0 ends a run.

    Every 0 counts as a symbol of its own, smaller than all words and ordered
    by position. Suffixes are therefore sorted as far as their run goes.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int):
        self.size, self.levels = len(symbols), max(1, int(alphabet).bit_length())
        self.rows = self._sorted_suffixes(symbols, alphabet)
        before = symbols[self.rows - 1]
        before[self.rows == 0] = 0
        self.first = np.r_[0, np.cumsum(np.bincount(symbols, minlength=alphabet + 1))]
        # The wavelet matrix: the bits of each level, as counts of ones before each row.
        self.ones, self.zeros = [], []
        for level in reversed(range(self.levels)):
            bit = (before >> level) & 1
            self.ones.append(np.r_[np.int32(0), np.cumsum(bit, dtype=np.int32)])
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            before = np.concatenate([before[bit == 0], before[bit == 1]])
        # Rows at the start of a run, and some in long runs, know their position.
        starts = np.r_[True, symbols[:-1] == 0]
        sampled = starts | (np.arange(self.size) % SAMPLE_EVERY == 0)
        self.sampled = sampled[self.rows]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = self.rows[self.sampled]
        del self.rows

    @staticmethod
    def _sorted_suffixes(symbols: np.ndarray, alphabet: int) -> np.ndarray:
        """Positions in suffix order, by doubling the sorted prefix of those that still tie."""
        size = len(symbols)
        wide = int(alphabet + 1).bit_length()
        depth = max(1, 62 // wide)
        key, ended = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=bool)
        for ahead in range(depth):
            symbol = np.zeros(size, dtype=np.int64)
            symbol[:max(0, size - ahead)] = symbols[ahead:]
            symbol[ended] = 0
            key = (key << wide) | symbol
            ended |= symbol == 0
        # Equal suffixes that end within the depth are in the order of their ends, which is that of position.
        order = np.argsort(key, kind="stable")
        sorted_key = key[order]
        fresh_group = np.r_[True, (sorted_key[1:] != sorted_key[:-1]) | ended[order[1:]]]
        rank = np.empty(size, dtype=np.int64)
        rank[order] = np.maximum.accumulate(np.where(fresh_group, np.arange(size), 0))
        while True:
            tied = np.flatnonzero(~(fresh_group & np.r_[fresh_group[1:], True]))
            if not len(tied):
                return order
            at = order[tied]
            again = np.lexsort((rank[at + depth], rank[at]))
            order[tied] = at = at[again]
            group, ahead = rank[at], rank[at + depth]
            fresh_group[tied] = np.r_[True, (group[1:] != group[:-1]) | (ahead[1:] != ahead[:-1])]
            rank[at] = np.maximum.accumulate(np.where(fresh_group[tied], tied, 0))
            depth *= 2

    def _step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Rows of the suffixes that start with ``word``, of those before ``row`` that have it in front."""
        start = np.zeros_like(row)
        for depth, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = (word >> (self.levels - 1 - depth)) & 1
            row = np.where(bit, zeros + ones[row], row - ones[row])
            start = np.where(bit, zeros + ones[start], start - ones[start])
        return self.first[word] + row - start

    def _word_before(self, row: np.ndarray) -> np.ndarray:
        word = np.zeros_like(row)
        for ones, zeros in zip(self.ones, self.zeros):
            bit = ones[row + 1] - ones[row]
            word = (word << 1) | bit
            row = np.where(bit, zeros + ones[row], row - ones[row])
        return word

    def search(self, phrases: PhraseSet) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        live = np.arange(len(phrases.lengths))
        low, high = np.zeros(len(live), dtype=np.int64), np.full(len(live), self.size, dtype=np.int64)
        done = []
        for step in range(1, phrases.words.shape[1] + 1):
            word = phrases.words[live, -step]
            low, high = self._step(word, low), self._step(word, high)
            found = high > low
            live, low, high = live[found], low[found], high[found]
            over = phrases.lengths[live] == step
            done.append((live[over], low[over], high[over]))
            live, low, high = live[~over], low[~over], high[~over]
        phrase, low, high = (np.concatenate(x) for x in zip(*done))
        counts = high - low
        rows = np.repeat(low - np.r_[0, np.cumsum(counts)[:-1]], counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self._locate(rows)

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        at, walked, away = np.empty(len(rows), dtype=np.int64), 0, np.arange(len(rows))
        while len(away):
            here = self.sampled[rows]
            at[away[here]] = self.samples[self.sample_rank[rows[here]]] + walked
            rows, away, walked = rows[~here], away[~here], walked + 1
            rows = self._step(self._word_before(rows), rows)
        return at


def _shard_hits(texts: list[list[bytes]], phrases: PhraseSet) -> list[tuple]:
    """(words, items, merged spans) for each text of one shard."""
    counts = np.array([len(t) for t in texts], dtype=np.int64)
    number = phrases.numbers.get
    # A 0 after each text keeps phrases within it.
    numbers: list[int] = []
    for words in texts:
        numbers.extend(map(number, words, repeat(0)))
        numbers.append(0)
    ids = np.array(numbers, dtype=np.int64)
    kept = (ids > 0) | np.r_[False, ids[:-1] > 0]  # one 0 ends a run
    place = np.flatnonzero(kept)
    hits = [(int(n), [], []) for n in counts]
    if not len(place) or not len(phrases.lengths):
        return hits
    phrase, at = FmIndex(ids[place], len(phrases.numbers)).search(phrases)
    start, begins = place[at], np.r_[0, np.cumsum(counts + 1)]
    order = np.lexsort((phrase, start))
    phrase, start = phrase[order], start[order]
    end = start + phrases.lengths[phrase]
    text = np.searchsorted(begins, start, side="right") - 1
    for i in np.unique(text):
        own = slice(*np.searchsorted(text, [i, i + 1]))
        first, last = start[own] - begins[i], np.maximum.accumulate(end[own] - begins[i])
        new = np.r_[True, first[1:] > last[:-1]]
        ends = last[np.r_[new[1:], True]]
        spans = [{"start": a, "end": b} for a, b in zip(first[new].tolist(), ends.tolist())]
        items = sorted({o for p in np.unique(phrase[own]) for o in phrases.owners[p]})
        hits[i] = (int(counts[i]), items, spans)
    return hits


def _hits_column(text: Column, phrases, shard_words: int) -> Column:
    """For each text: its number of words, the items found in it and the spans to remove."""

    @F.pandas_udf(HITS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, shard, size = [], [], 0
            for text in batch:
                shard.append(words_of(text))
                size += len(shard[-1])
                if size >= shard_words:
                    found += _shard_hits(shard, phrases.value)
                    shard, size = [], 0
            yield pd.DataFrame(found + _shard_hits(shard, phrases.value) if shard else found,
                               columns=["n_words", "items", "spans"])

    return search(text.cast("binary"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, out: str = "hits", text: str = "text", item: str = "item_id",
                   window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with a struct ``out``: n_words, n_hit, the sorted ids of the items found, and merged word spans.

    A phrase is any ``window`` words in a row of an item, or a whole shorter
    item. The benchmark is a query set against all texts: its items go to the
    tasks in blocks of bounded size, and each block passes over the texts
    without a shuffle. Items that share an id count once. Passages of an item
    without id are hits too, but no id stands for them. A null text has no words
    and no hits.
    """
    items = benchmark.select(F.col(item).cast("string").alias("id"), F.col("text").cast("binary").alias("text"))
    items = items.where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // block_bytes))
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(PhraseSet([(r.id, bytes(r.text)) for r in rows], window))
        columns.append(_hits_column(F.col(text), phrases, shard_words))
    names = [fresh(docs, f"found_{i}_") for i in range(blocks)]
    found = docs.select("*", *[c.alias(n) for c, n in zip(columns, names)])
    spans = F.array_sort(F.flatten(F.array(*[F.col(n)["spans"] for n in names])))
    merged = F.aggregate(spans, F.array().cast("array<struct<start:int,end:int>>"), _add_span) if blocks > 1 else spans
    both = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(n)["items"] for n in names]))))
    n_hit = F.aggregate(merged, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    hits = F.struct(F.col(names[0])["n_words"].alias("n_words"), n_hit.alias("n_hit"), both.alias("items"),
                    merged.alias("spans"))
    return found.withColumn(out, hits).drop(*names)


def _add_span(merged: Column, span: Column) -> Column:
    """Add the next span by start: it lengthens the last one if they touch."""
    last = F.try_element_at(merged, F.lit(-1))
    joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
    touches = (F.size(merged) > 0) & (last["end"] >= span["start"])
    return F.when(touches, F.concat(F.slice(merged, 1, F.size(merged) - 1), F.array(joined))).otherwise(
        F.concat(merged, F.array(span)))


def is_contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of the words are benchmark passages."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the texts that are contaminated by ``benchmark``; all others stay as they are."""
    hits = fresh(docs, "hits_")
    return benchmark_hits(docs, benchmark, hits).where(~is_contaminated(F.col(hits))).select(*docs.columns)


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each document shares with the benchmark items, and whether that contaminates it."""
    docs = read_corpus(spark, base_dir, "documents").select("doc_id", "text")
    hits = F.col("hits")
    return benchmark_hits(docs, read_corpus(spark, base_dir, "benchmark")).select(
        "doc_id", hits["n_words"].alias("n_words"), hits["n_hit"].alias("n_hit"),
        F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        is_contaminated(hits).alias("contaminated"), hits["spans"].alias("spans"))
