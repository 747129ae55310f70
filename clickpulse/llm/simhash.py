"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

A fingerprint is cut into two 32-bit segments. Where two fingerprints differ in
at most three bits, one of the segments differs in at most one bit. Each segment
is indexed under its 32 variants with one bit left out, so such a pair meets
under an equal key, and the bit distance of the whole fingerprints is checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import content_keys, fresh, read_corpus
from clickpulse.llm.components import connected_components

WORDS_PER_SHINGLE = 3
SEED = 42
# Two segments cover up to three differing bits.
MAX_DISTANCE = 3
SEGMENT_BITS = 32
# Runs of equal keys up to this length are compared at every offset at once.
SHORT_RUN = 24


def fingerprint(text: bytes | None, words: int = WORDS_PER_SHINGLE) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' hashes.

    Letters A-Z are lowered and words end at ASCII white space. Fewer words
    than a shingle has make one shingle; a text without words, or none, gives 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, words: int = WORDS_PER_SHINGLE) -> Column:
    """The fingerprint of each text, as a signed long with the same bits."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, words) for t in texts], dtype="u8").view("i8"))

    return of(text.cast("binary"))


def _variants(mark: str) -> Column:
    """The 64 keys of a fingerprint: segment, bit left out, and the other bits of the segment."""
    low = F.col(mark).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))
    keys = []
    for s, segment in enumerate((low, F.shiftrightunsigned(mark, SEGMENT_BITS))):
        for bit in range(SEGMENT_BITS):
            rest = segment.bitwiseAND(F.lit(((1 << SEGMENT_BITS) - 1) ^ (1 << bit)))
            keys.append(rest.bitwiseOR(F.lit((s * SEGMENT_BITS + bit) << SEGMENT_BITS)))
    return F.explode(F.array(*keys))


def _spanning_links(marks: np.ndarray, distance: int) -> tuple[list, list]:
    """Links that join what is within ``distance`` bits, directly or over others of ``marks``.

    Each step takes what is near one mark out of those not reached yet, so a
    group of close marks costs about its own size, not its square.
    """
    left, right, rest = [], [], marks
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            mark = reached.pop()
            near = np.bitwise_count(rest ^ mark) <= distance
            if near.any():
                found, rest = rest[near], rest[~near]
                left.append(np.full(len(found), mark))
                right.append(found)
                reached.extend(found)
    return left, right


def _run_links(keys: np.ndarray, marks: np.ndarray, distance: int) -> pd.DataFrame:
    """The links within each run of equal keys."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    lengths = np.diff(np.r_[starts, len(keys)])
    left, right = [], []
    for i in np.flatnonzero(lengths > SHORT_RUN):
        a, b = _spanning_links(marks[starts[i]:starts[i] + lengths[i]], distance)
        left += a
        right += b
    short = np.repeat(lengths, lengths) <= SHORT_RUN
    keys, marks = keys[short], marks[short]
    for offset in range(1, min(SHORT_RUN, int(lengths.max()))):
        same = np.flatnonzero(keys[offset:] == keys[:-offset])
        a, b = marks[same], marks[same + offset]
        near = np.bitwise_count(a ^ b) <= distance
        left.append(a[near])
        right.append(b[near])
    if not left:
        return pd.DataFrame({"u": np.array([], "i8"), "v": np.array([], "i8")})
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], axis=1), axis=0)
    return pd.DataFrame({"u": pairs[:, 0].view("i8"), "v": pairs[:, 1].view("i8")})


def _links(batches: Iterator[pd.DataFrame], distance: int) -> Iterator[pd.DataFrame]:
    """Links of rows sorted by key; the last run of a batch waits for the next batch."""
    keys, marks = np.array([], "i8"), np.array([], "u8")
    for batch in batches:
        keys = np.concatenate([keys, batch["key"].to_numpy()])
        marks = np.concatenate([marks, batch["mark"].to_numpy().view("u8")])
        whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if whole:
            yield _run_links(keys[:whole], marks[:whole], distance)
            keys, marks = keys[whole:], marks[whole:]
    if len(keys):
        yield _run_links(keys, marks, distance)


def near_links(marks: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (u, v) that connect the distinct fingerprints in column ``mark`` within ``distance`` bits.

    What is connected by pairs within the distance is connected by these links
    too, but a group of close fingerprints gives few more links than members.
    A task holds one run of equal keys at a time: 16 bytes for each distinct
    fingerprint that shares 31 bits of a segment, however many rows have it.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"two segments find distances from 0 to {MAX_DISTANCE}")
    keyed = marks.select("mark", _variants("mark").alias("key"))
    return (keyed.repartition("key").sortWithinPartitions("key")
            .mapInPandas(lambda batches: _links(batches, distance), "u long, v long").distinct())


def near_duplicate_groups(rows: DataFrame, key: str, mark: str, distance: int = MAX_DISTANCE) -> DataFrame:
    """(mark, least key) for each distinct fingerprint: the least ``key`` of all rows its group reaches.

    Copies collapse to one fingerprint before anything is compared.
    """
    own = rows.groupBy(F.col(mark).alias("mark")).agg(F.min(key).alias("least")).checkpoint()
    roots = connected_components(near_links(own.select("mark"), distance)).checkpoint()
    joined = own.join(roots.withColumnRenamed("node", "mark"), "mark")
    of_root = joined.groupBy("root").agg(F.min("least").alias("group_least"))
    linked = roots.join(of_root, "root").select(F.col("node").alias("mark"), "group_least")
    return own.join(linked, "mark", "left").select("mark", F.coalesce("group_least", "least").alias("least"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         words: int = WORDS_PER_SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least key.

    A row with a null key stays only where its group has no other key; of rows
    with equal keys one stays. Texts without words, nulls among them, have
    fingerprint 0 and are a group like any other. Groups are found over narrow
    rows; the texts move once, to meet the 128-bit content hash of what stays.
    """
    contents, names = content_keys(docs), [fresh(docs, "content_a"), fresh(docs, "content_b")]
    rows = docs.select(F.struct(F.col(key).isNull().alias("no_key"), F.col(key).alias("key"), *contents).alias("row"),
                       fingerprint_column(F.col(text), words).alias("mark")).checkpoint()
    kept = near_duplicate_groups(rows, "row", "mark", distance).select("least.*").select(*names).distinct()
    found = docs.select("*", *contents).join(kept, names, "left_semi")
    # Rows that are equal in every column share their hash; one of them is enough.
    nth = fresh(found, "nth_")
    return (found.withColumn(nth, F.row_number().over(Window.partitionBy(*names).orderBy(*names)))
            .where(F.col(nth) == 1).select(*docs.columns))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest doc_id its near duplicates reach."""
    docs = read_corpus(spark, base_dir, "documents")
    rows = docs.select("doc_id", fingerprint_column(F.col("text")).alias("mark")).checkpoint()
    groups = near_duplicate_groups(rows, "doc_id", "mark")
    return rows.join(groups, "mark").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id"))
