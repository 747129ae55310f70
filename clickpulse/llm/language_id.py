"""Language identification with a small recurrent network over bytes.

Two gated recurrent layers read each word's bytes, one from either end, and
every byte gets a probability for each language. A text's language is the one
with the largest product of these over all its bytes. The network sees one word
at a time, so a task computes each distinct word once and counts it wherever it
occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import fold, read_corpus

HELD_OUT_FOLD = 2
UNDETERMINED = "und"
# A word of more bytes is read in pieces.
PIECE_BYTES = 24
# The network learns from this many texts of a language, and pieces of a text, at most.
TEXTS_PER_LANGUAGE, PIECES_PER_TEXT = 400, 120
HIDDEN = 12
# Distinct pieces a task remembers before it starts anew.
REMEMBERED = 200_000


def pieces_of(text: str) -> list[bytes]:
    """The words of a whole text in lower case, as UTF-8 bytes cut into pieces."""
    words = text.lower().encode("utf-8", "replace").split()
    if max(map(len, words), default=0) <= PIECE_BYTES:
        return words
    return [w[i:i + PIECE_BYTES] for w in words for i in range(0, len(w), PIECE_BYTES)]


def _by_length(pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions in ``pieces``, their bytes as a matrix) for each length."""
    lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join([pieces[i] for i in at]), dtype=np.uint8).reshape(len(at), length)


class ByteNetwork:
    """A bidirectional gated recurrent network that labels every byte of a piece."""

    def __init__(self, languages: list[str], hidden: int = HIDDEN, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.languages, self.hidden = languages, hidden
        scale = hidden ** -0.5
        # For each direction: what a byte adds to the gates and the new state, and what the last state adds.
        shapes = {"in0": (256, 3 * hidden), "in1": (256, 3 * hidden), "gates0": (hidden, 2 * hidden),
                  "gates1": (hidden, 2 * hidden), "new0": (hidden, hidden), "new1": (hidden, hidden),
                  "out": (2 * hidden, len(languages)), "bias": (1, len(languages))}
        self.weights = {k: draw.normal(0, scale, s).astype(np.float32) for k, s in shapes.items()}

    def _read(self, text: np.ndarray, side: int, keep: list | None = None) -> np.ndarray:
        """The state after each byte, (bytes, pieces, hidden), read from the start (0) or the end (1)."""
        w, n = self.weights, self.hidden
        state, states = np.zeros((len(text), n), dtype=np.float32), np.empty((text.shape[1], len(text), n), np.float32)
        for at in range(text.shape[1])[::-1 if side else 1]:
            given = w[f"in{side}"][text[:, at]]
            gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :2 * n] + state @ w[f"gates{side}"]))
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(given[:, 2 * n:] + (reset * state) @ w[f"new{side}"])
            if keep is not None:
                keep.append((at, state, update, reset, new))
            state = state + update * (new - state)
            states[at] = state
        return states

    def log_probabilities(self, text: np.ndarray, keep: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The log-probability of each language at each byte, and the states they come from."""
        states = np.concatenate([self._read(text, side, keep and keep[side]) for side in (0, 1)], axis=2)
        logits = states @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(axis=2, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=2, keepdims=True)), states

    def gradients(self, text: np.ndarray, label: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all bytes and its slope in every weight, by backpropagation through time."""
        w, n, keep = self.weights, self.hidden, ([], [])
        logs, states = self.log_probabilities(text, keep)
        rows = np.arange(len(text))
        loss = -float(logs[:, rows, label].mean())
        error = np.exp(logs)
        error[:, rows, label] -= 1
        error /= error.shape[0] * error.shape[1]
        slopes = {k: np.zeros_like(v) for k, v in w.items()}
        slopes["out"] = np.einsum("tnh,tnk->hk", states, error)
        slopes["bias"] = error.sum(axis=(0, 1))[None]
        from_out = error @ w["out"].T
        for side in (0, 1):
            later = np.zeros((len(text), n), dtype=np.float32)
            for at, state, update, reset, new in reversed(keep[side]):
                total = later + from_out[at, :, side * n:(side + 1) * n]
                to_new = total * update * (1 - new * new)
                to_update = total * (new - state) * update * (1 - update)
                to_mixed = to_new @ w[f"new{side}"].T
                to_reset = to_mixed * state * reset * (1 - reset)
                to_gates = np.concatenate([to_update, to_reset], axis=1)
                slopes[f"new{side}"] += (reset * state).T @ to_new
                slopes[f"gates{side}"] += state.T @ to_gates
                np.add.at(slopes[f"in{side}"], text[:, at], np.concatenate([to_gates, to_new], axis=1))
                later = total * (1 - update) + to_mixed * reset + to_gates @ w[f"gates{side}"].T
        return loss, slopes

    def train(self, pieces: list[bytes], labels: np.ndarray, passes: int = 2, rows: int = 512, rate: float = 0.02,
              seed: int = 0) -> None:
        """Adam steps over batches of pieces of one length."""
        draw, step = np.random.default_rng(seed), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        batches = [(text[i:i + rows], labels[at[i:i + rows]]) for at, text in _by_length(pieces)
                   for i in range(0, len(at), rows)]
        total = passes * len(batches)
        for _ in range(passes):
            for b in draw.permutation(len(batches)):
                step += 1
                for k, slope in self.gradients(*batches[b])[1].items():
                    mean[k] += 0.1 * (slope - mean[k])
                    square[k] += 0.01 * (slope * slope - square[k])
                    move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)
                    self.weights[k] -= np.float32(rate * (1 - step / (total + 1))) * move

    def piece_scores(self, pieces: list[bytes]) -> np.ndarray:
        """For each piece, the log-probabilities of the languages summed over its bytes."""
        scores = np.zeros((len(pieces), len(self.languages)), dtype=np.float32)
        for at, text in _by_length(pieces):
            for i in range(0, len(at), 4096):
                scores[at[i:i + 4096]] = self.log_probabilities(text[i:i + 4096])[0].sum(axis=0)
        return scores


class TextLabeller:
    """Labels texts, remembering the scores of the pieces it has met."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.scores = np.zeros((0, len(self.network.languages)), dtype=np.float32)

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, its probability) of each text; ``und`` and 0 if it has no letter or nothing was learned."""
        if len(self.known) > REMEMBERED:
            self._forget()
        lettered = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        pieces = [pieces_of(t) if ok else [] for t, ok in zip(texts, lettered)]
        new = [p for p in dict.fromkeys(chain.from_iterable(pieces)) if p not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, self.network.piece_scores(new)])
        labels = []
        for own, ok in zip(pieces, lettered):
            if not ok or not self.network.languages:
                labels.append((UNDETERMINED, 0.0))
                continue
            total = self.scores[list(map(self.known.__getitem__, own))].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            labels.append((self.network.languages[best], float(1 / np.exp(total - total[best]).sum())))
        return labels


def training_texts(known: DataFrame, counts: dict[str, int], texts: int) -> DataFrame:
    """Up to ``texts`` rows of each language, those with the least ``place``, a hash of their key between 0 and 1."""
    # A share of each language that gives about twice the texts needed comes first; repeated keys can exceed it.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 2 * texts / n + 20 / n)])
    some = known.where(place < share[F.col("lang")]).withColumn("place", place)
    in_order = Window.partitionBy("lang").orderBy("place", F.xxhash64("text"))
    return some.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= texts).drop("rank")


def fit_languages(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE, pieces: int = PIECES_PER_TEXT) -> ByteNetwork:
    """Learn from texts with a known language outside the held-out fold.

    Each language gives up to ``texts`` texts, by the hash of their key, and
    each text up to ``pieces`` pieces spread over its whole length.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id")) != HELD_OUT_FOLD))
    counts = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return ByteNetwork([])
    some = training_texts(known, counts, texts)

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for lang, at, text in zip(batch["lang"], batch["place"], batch["text"]):
                own = pieces_of(text)
                rows.append((lang, at, own[::max(1, -(-len(own) // pieces))]))
            yield pd.DataFrame(rows, columns=["lang", "place", "pieces"])

    rows = some.select("lang", "place", "text").mapInPandas(spread, "lang string, place double, pieces array<binary>")
    by_language: dict[str, list] = {lang: [] for lang in sorted(counts)}
    for r in rows.collect():
        by_language[r.lang].append((r.place, [bytes(p) for p in r.pieces]))
    found, labels = [], []
    for label, own in enumerate(by_language.values()):
        mine = list(chain.from_iterable(p for _, p in sorted(own)[:texts]))
        found += mine
        labels += [label] * len(mine)
    network, order = ByteNetwork(list(by_language)), np.random.default_rng(0).permutation(len(found))
    network.train([found[i] for i in order], np.array(labels, dtype=np.int64)[order])
    return network


def language_column(text: Column, network) -> Column:
    """A struct (lang, score) for each whole text; ``network`` is a broadcast network."""

    @F.pandas_udf("lang string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        labeller = TextLabeller(network.value)
        for texts in batches:
            rows = [x for i in range(0, len(texts), 1000) for x in labeller.label(texts[i:i + 1000].tolist())]
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return label(text)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document and its probability."""
    docs = read_corpus(spark, base_dir, "documents")
    network = spark.sparkContext.broadcast(fit_languages(docs.select("doc_id", "text", "lang")))
    held_out = fold(F.col("doc_id")) == HELD_OUT_FOLD
    return docs.select("doc_id", held_out.alias("held_out"), language_column(F.col("text"), network).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
