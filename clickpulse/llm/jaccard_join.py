"""Groups of texts whose sets of word shingles are similar, by a size-aware join.

Small sets are light: each lists every subset that a similar set may share with
it, and texts that meet under an equal subset are similar without a further
check. Large sets are heavy: each puts its rarest shingles into inverted lists,
and sets that meet in a list are compared in full. The size that parts the two
is the one with the least expected cost on a sample of texts.

A pair counts as similar where 100 * shared >= percent * united shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.llm.columns import broadcast_if_small, read_corpus
from clickpulse.llm.components import connected_components

WORDS = 4
PERCENT = 85
# Texts that decide which shingles count as common and where small sets end. Both steer the cost, never the result.
SAMPLE_TEXTS = 2_000
COMMON_SHINGLES = 100_000
# No set above this size is worth listing by its subsets.
LARGEST_LIGHT = 30
# A set that more pairs than this need is copied, so that no task compares one set with all others.
PAIRS_PER_COPY = 1_000
# Texts to compare are sent for by their 16-byte ids up to this number; beyond it the join shuffles the texts.
NEEDED_TEXTS = 200_000
# Members of an inverted list that are compared at once.
LIST_PART = 4_096
# Pairs of list members, and bytes of their parity marks, that a task looks at together.
PAIRS_AT_ONCE = 1_000_000
MARK_BYTES = 32_000_000
# A member of a list is compared with so many likely partners at first, and again after a pass that found so many links.
PARTNERS = 8
MANY_LINKS = 10_000
ALL_PARTNERS = 1 << 62
VOCABULARY = 1_000_000
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words, each computed once while it is held."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= VOCABULARY:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes | None, words: int, hashes: WordHashes) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; fewer words than a shingle has make one together."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return np.empty(0, "i8")
    each = np.fromiter(map(hashes.__getitem__, tokens), "u8", len(tokens))
    width = min(words, len(each))
    count = len(each) - width + 1
    mixed = np.full(count, width, "u8")
    for i in range(width + 1):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD
        if i < width:
            mixed += each[i:i + count]
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view("i8"))


def least_shared(size: int, percent: int) -> int:
    """How many shingles a set of ``size`` shares at least with any similar set."""
    return -(-percent * size // 100)


def light_limit(sizes: Counter, percent: int) -> int:
    """The size up to which listing subsets costs less than inverted lists, from the number of texts of each size.

    A light set costs its subsets, a heavy one its list entries and its own
    size, as it may have to be compared in full. Light sets that can be similar
    to a heavy one need list entries too.
    """
    def cost(limit: int) -> int:
        total = 0
        for size, texts in sizes.items():
            spare = size - least_shared(size, percent)
            if size <= limit:
                total += texts * sum(comb(size, left_out) for left_out in range(spare + 1))
            else:
                total += texts * size
            if size >= least_shared(limit + 1, percent):
                total += texts * (spare + 1)
        return total

    return min(range(LARGEST_LIGHT + 1), key=cost)


def rarest(shingles: np.ndarray, common: np.ndarray, ranks: np.ndarray, count: int) -> tuple[np.ndarray, int]:
    """The first ``count`` shingles in the order of all texts, and how many of them are not common.

    Shingles outside ``common`` (sorted) come first, by hash; common ones follow by rank.
    """
    at = np.searchsorted(common, shingles)
    is_common = np.zeros(len(shingles), bool)
    inside = at < len(common)
    is_common[inside] = common[at[inside]] == shingles[inside]
    rare = shingles[~is_common][:count]
    late = shingles[is_common][np.argsort(ranks[at[is_common]])][:count - len(rare)]
    return np.concatenate([rare, late]), len(rare)


def parity_mark(shingles: np.ndarray) -> bytes:
    """One bit for each bin of shingle hashes: whether it holds an odd number. There are one to two bins a shingle.

    Unlike sets then differ in about half their bins, similar ones in a sixth at most.
    """
    bins = max(256, 1 << (len(shingles) - 1).bit_length())
    return np.packbits(np.bincount(shingles & (bins - 1), minlength=bins) & 1).tobytes()


def least_differences(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least number of shingles in which two sets differ, from their parity marks; each row holds one mark.

    Each bit in which two marks differ stands for at least one shingle. The
    halves of a longer mark are laid over each other until both are equally long.
    """
    while left.shape[1] != right.shape[1]:
        if left.shape[1] < right.shape[1]:
            left, right = right, left
        half = left.shape[1] // 2
        left = left[:, :half] ^ left[:, half:]
    return np.bitwise_count((left ^ right).view("u8")).sum(axis=1, dtype="i8")


def _keys_column(words: int, percent: int, limit: int, common: np.ndarray, ranks: np.ndarray) -> Column:
    """Per text: the size and parity mark of its set, its entries for the inverted lists, and its subsets if it is light.

    Copies of a text in one task list their keys once.
    """

    @F.pandas_udf("size int, mark binary, entries array<long>, rare int, subsets array<struct<shared:int,digest:binary>>")
    def of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for texts, first, second in batches:
            rows = []
            for text, *key in zip(texts, first, second):
                shingles = shingle_set(text, words, hashes)
                size, mark, entries, rare, subsets = len(shingles), None, [], 0, []
                if size and tuple(key) not in seen:
                    seen.add(tuple(key))
                    least = least_shared(size, percent)
                    if size >= least_shared(limit + 1, percent):
                        mark = parity_mark(shingles)
                        entries, rare = rarest(shingles, common, ranks, size - least + 1)
                    if size <= limit:
                        subsets = [{"shared": shared, "digest": xxhash.xxh3_128_digest(np.array(part).tobytes())}
                                   for shared in range(least, size + 1) for part in combinations(shingles, shared)]
                rows.append((size, mark, entries, rare, subsets))
            yield pd.DataFrame(rows, columns=["size", "mark", "entries", "rare", "subsets"])

    return of("text", "id.a", "id.b")


def _set_column(text: Column, words: int) -> Column:
    @F.pandas_udf("array<long>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            yield pd.Series([shingle_set(text, words, hashes) for text in texts], dtype=object)

    return of(text)


def _order(texts: DataFrame, words: int, percent: int) -> tuple[int, np.ndarray, np.ndarray]:
    """The light limit, and the shingles that several sampled texts share with their ranks, rarest first."""
    every = max(1, texts.count() // SAMPLE_TEXTS)
    sample = texts.where(F.pmod("id.a", F.lit(every)) == 0).dropDuplicates(["id"])
    sets = sample.select(_set_column(F.col("text"), words).alias("shingles")).checkpoint()
    sizes = Counter({r[0]: r[1] for r in sets.groupBy(F.size("shingles")).count().collect() if r[0]})
    found = (sets.select(F.explode("shingles").alias("shingle")).groupBy("shingle").count().where("count > 1")
             .orderBy(F.desc("count"), "shingle").limit(COMMON_SHINGLES).collect())
    common = np.array([r[0] for r in found], "i8")
    by_hash = np.argsort(common)
    return light_limit(sizes, percent), common[by_hash], -by_hash


def _similar(percent: int, shared: Column, left: Column, right: Column) -> Column:
    return 100 * shared >= percent * (left + right - shared)


def _light_links(keys: DataFrame, percent: int) -> DataFrame:
    """Links of light sets to the smallest set that has the same subset.

    Where two sets share a subset that makes them similar, both are similar to that smallest set.
    """
    subsets = keys.select("id", F.col("keys.size").alias("size"), F.explode("keys.subsets").alias("subset"))
    smallest = subsets.groupBy("subset").agg(F.min(F.struct("size", "id")).alias("least"))
    return subsets.join(smallest, "subset").where(
        (F.col("id") != F.col("least.id"))
        & _similar(percent, F.col("subset.shared"), F.col("size"), F.col("least.size"))
    ).select(F.col("least.id").alias("u"), F.col("id").alias("v"))


def _lists(keys: DataFrame) -> DataFrame:
    """The members of all inverted lists with at least two texts, each with the smallest member of its list.

    A task holds one list of a rare shingle at a time. Common shingles are few:
    each task finds the ends of its own part of a list, and those of the whole
    list are sent back to the members where they are.
    """
    # Size and place share a number, since these are the most rows that the join ever moves.
    entries = keys.select("id.*", F.col("keys.rare").alias("rare"), F.col("keys.size").alias("size"),
                          F.posexplode("keys.entries").alias("place", "shingle"))
    rare, common = (part.select("shingle", (F.shiftleft(F.col("size").cast("long"), 32) + F.col("place")).alias("spot"), "a", "b")
                    for part in (entries.where("place < rare"), entries.where("place >= rare")))
    member = F.struct("spot", "a", "b")
    within = Window.partitionBy("shingle")
    rare = rare.withColumns({"first": F.min(member).over(within), "last": F.max(member).over(within),
                             "entries": F.count("*").over(within)})
    ends = common.groupBy("shingle").agg(F.min(member).alias("first"), F.max(member).alias("last"), F.count("*").alias("entries"))
    met = rare.union(common.join(F.broadcast(ends), "shingle")).where("first.a <> last.a or first.b <> last.b")

    def unpacked(spot: str, a: str, b: str) -> Column:
        return F.struct(F.shiftright(spot, 32).cast("int").alias("size"), F.struct(F.col(a).alias("a"), F.col(b).alias("b")).alias("id"),
                        F.col(spot).bitwiseAND(F.lit((1 << 32) - 1)).cast("int").alias("place"))

    return met.select("shingle", unpacked("spot", "a", "b").alias("own"),
                      unpacked("first.spot", "first.a", "first.b").alias("first"), "entries").distinct()


def _may_be_similar(percent: int, left: str, right: str) -> Column:
    """Whether two members of a list can be similar if this list's shingle is the first that they share."""
    left_size, right_size = F.col(f"{left}.size"), F.col(f"{right}.size")
    most = F.least(left_size - F.col(f"{left}.place"), right_size - F.col(f"{right}.place"))
    return (F.col(f"{left}.id") != F.col(f"{right}.id")) & _similar(percent, most, left_size, right_size)


def _of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row for each text in ``pairs``."""
    ids = pairs.select(F.col("u").alias("id")).union(pairs.select("v")).distinct()
    return rows.join(broadcast_if_small(ids, NEEDED_TEXTS), "id").dropDuplicates(["id"])


def _promising(pairs: DataFrame, marks: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (u, v) that can be similar by their sizes and parity marks."""

    @F.pandas_udf("int")
    def difference(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([least_differences(np.frombuffer(a, "u1")[None], np.frombuffer(b, "u1")[None])[0]
                          for a, b in zip(left, right)], dtype="int32")

    left, right = (marks.select(F.col("id").alias(side), F.struct("size", "mark").alias(f"of_{side}")) for side in "uv")
    sizes = F.col("of_u.size") + F.col("of_v.size")
    most_shared = F.floor((sizes - difference("of_u.mark", "of_v.mark")) / 2)
    return (pairs.distinct().join(left, "u").join(right, "v")
            .where(_similar(percent, most_shared, F.col("of_u.size"), F.col("of_v.size"))).select("u", "v").checkpoint())


def _compared(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the distinct pairs (u, v) whose whole sets are similar."""
    uses = pairs.groupBy("u").agg((F.count("*") / PAIRS_PER_COPY).cast("int").alias("copies"))
    sets = _of_pairs(texts.select("id", "text"), pairs).select(
        "id", _set_column(F.col("text"), words).alias("shingles")).checkpoint()
    left = (sets.join(uses.withColumnRenamed("u", "id"), "id")
            .select(F.col("id").alias("u"), F.col("shingles").alias("left"),
                    F.explode(F.sequence(F.lit(0), "copies")).alias("copy")))
    right = sets.select(F.col("id").alias("v"), F.col("shingles").alias("right"))
    return (pairs.join(uses, "u").withColumn("copy", F.pmod(F.xxhash64("v"), F.col("copies") + 1).cast("int"))
            .drop("copies").join(right, "v").join(left, ["u", "copy"])
            .where(_similar(percent, F.size(F.array_intersect("left", "right")), F.size("left"), F.size("right")))
            .select("u", "v").checkpoint())


def _connected(links: DataFrame) -> DataFrame:
    """(id, root) for all texts in ``links`` (u, v): texts that links connect have the same root."""
    return connected_components(links.distinct().checkpoint()).withColumnRenamed("node", "id").checkpoint()


class Marks:
    """Parity marks of rows, by their width."""

    def __init__(self, marks: np.ndarray, size: np.ndarray):
        self.size, self.widths = size, np.fromiter(map(len, marks), "i8", len(marks))
        self.place, self.of_width = np.zeros(len(marks), "i8"), {}
        for width in np.unique(self.widths):
            rows = np.flatnonzero(self.widths == width)
            self.place[rows] = np.arange(len(rows))
            self.of_width[width] = np.frombuffer(b"".join(marks[rows]), "u1").reshape(-1, width)

    def most_similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """For each pair of rows, how many percent of their shingles the two sets share at most, by their marks."""
        apart, kinds = np.zeros(len(left), "i8"), self.widths[left] << 32 | self.widths[right]
        for kind in np.unique(kinds):
            pairs, one, two = np.flatnonzero(kinds == kind), self.of_width[kind >> 32], self.of_width[kind & 0xFFFFFFFF]
            for part in np.array_split(pairs, 1 + len(pairs) * max(one.shape[1], two.shape[1]) // MARK_BYTES):
                apart[part] = least_differences(one[self.place[left[part]]], two[self.place[right[part]]])
        both = self.size[left] + self.size[right]
        shared = (both - apart) // 2
        return 100 * shared / (both - shared)


def _list_pairs(members: pd.DataFrame, percent: int, partners: int) -> Iterator[pd.DataFrame]:
    """Pairs within whole parts of lists that can be similar and are not connected yet.

    Rows that ask are compared with the rows of their part that answer; a row
    can do both. Each that asks gets its likeliest ``partners``; ``more`` is set
    if it has others.
    """
    # In each part those that only answer come first and those that only ask last.
    members = members.sort_values(["part", "asks", "answers", "a", "b"], ascending=[True, True, False, True, True], ignore_index=True)
    part, shingle, size, place, a, b, root_a, root_b = (
        members[c].to_numpy() for c in ("part", "shingle", "size", "place", "a", "b", "root_a", "root_b"))
    outer, marks = members["outer"].to_numpy(), Marks(members["mark"].to_numpy(), size)
    first, asking = np.searchsorted(part, part), np.flatnonzero(members["asks"])
    answers = np.bincount(first[members["answers"]], minlength=len(part))[first[asking]]
    done = np.r_[0, np.cumsum(answers)]
    for rows in np.split(np.arange(len(asking)), np.flatnonzero(np.diff(done[1:] // PAIRS_AT_ONCE)) + 1):
        left = np.repeat(asking[rows], answers[rows])
        right = first[left] + np.arange(len(left)) - np.repeat(done[rows] - done[rows[:1]], answers[rows])
        most = np.minimum(size[left] - place[left], size[right] - place[right])
        # Where both ask, one of the two questions is enough.
        keep = (((root_a[left] != root_a[right]) | (root_b[left] != root_b[right]))
                & (100 * most >= percent * (size[left] + size[right] - most))
                & (~outer[right] | (a[left] < a[right]) | ((a[left] == a[right]) & (b[left] < b[right]))))
        left, right = left[keep], right[keep]
        similarity = marks.most_similar(left, right)
        likely = np.flatnonzero(similarity >= percent)
        likely = likely[np.lexsort((-similarity[likely], left[likely]))]
        left, right = left[likely], right[likely]
        start, end = np.searchsorted(left, left), np.searchsorted(left, left, "right")
        keep, more = np.arange(len(left)) - start < partners, end - start > partners
        left, right = left[keep], right[keep]
        yield pd.DataFrame({"ua": a[left], "ub": b[left], "va": a[right], "vb": b[right], "shingle": shingle[left], "more": more[keep]})


def _open_pairs(batches: Iterator[pd.DataFrame], percent: int, partners: int) -> Iterator[pd.DataFrame]:
    """Pairs of rows sorted by part; the last part of a batch waits for the next batch."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if held is None else pd.concat([held, batch], ignore_index=True)
        last = batch["part"] == batch["part"].iloc[-1]
        held = batch[last]
        if not last.all():
            yield from _list_pairs(batch[~last], percent, partners)
    if held is not None:
        yield from _list_pairs(held, percent, partners)


def _unconnected(lists: DataFrame, groups: DataFrame, marks: DataFrame, percent: int, partners: int) -> DataFrame:
    """The distinct pairs (u, v) that share a list, are not connected by ``groups`` and can be similar.

    A list gives up to ``partners`` pairs for each of its members and part.
    ``unfinished`` holds the lists that have others for a member of the pair.

    In each list, members outside its largest group ask all members. A long list
    is dealt in parts, each with up to LIST_PART of those who ask and who answer.
    """
    members = lists.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    counts = members.groupBy("shingle", "root").count().groupBy("shingle").agg(
        F.sum("count").alias("all"), F.max(F.struct("count", "root")).alias("largest"))
    counts = counts.withColumn("asking", F.col("all") - F.col("largest.count")).where("asking > 0")
    members = (members.join(counts, "shingle").withColumn("outer", F.col("root") != F.col("largest.root"))
               .join(marks.select("id", "mark"), "id"))

    def parts(total: str) -> Column:
        return F.floor((F.col(total) - 1) / LIST_PART).cast("int")

    def dealt(total: str) -> Column:
        return F.pmod(F.xxhash64("id"), parts(total) + 1).cast("int")

    def place(row: Column, column: Column) -> Column:
        return F.struct((F.col("outer") & (row == dealt("asking"))).alias("asks"), (column == dealt("all")).alias("answers"),
                        F.xxhash64("shingle", row, column).alias("part"))

    # Where the row in which a member asks meets the column in which it answers, it is sent once for both.
    answering = F.transform(F.sequence(F.lit(0), parts("asking")), lambda row: place(row, dealt("all")))
    asking = F.filter(F.transform(F.sequence(F.lit(0), parts("all")), lambda column: place(dealt("asking"), column)), lambda to: ~to["answers"])
    dealt_out = members.select(
        "shingle", "id.*", "size", "place", F.col("root.a").alias("root_a"), F.col("root.b").alias("root_b"), "mark", "outer",
        F.explode(F.when(F.col("outer"), F.concat(asking, answering)).otherwise(answering)).alias("to")).select("*", "to.*").drop("to")
    pairs = dealt_out.repartition("part").sortWithinPartitions("part").mapInPandas(
        lambda batches: _open_pairs(batches, percent, partners), "ua long, ub long, va long, vb long, shingle long, more boolean")
    u, v = (F.struct(F.col(f"{side}a").alias("a"), F.col(f"{side}b").alias("b")) for side in "uv")
    return (pairs.select(F.least(u, v).alias("u"), F.greatest(u, v).alias("v"), F.when(F.col("more"), F.col("shingle")).alias("unfinished"))
            .groupBy("u", "v").agg(F.collect_set("unfinished").alias("unfinished")).checkpoint())


def _groups(keys: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, root) for all texts with a similar one: texts that links between similar sets connect have the same root.

    At first the members of an inverted list are compared with its smallest one
    alone. Then each member is compared with its likeliest partners that it is
    not connected with, as long as that finds many links. Both join the near
    copies of a large group without forming its pairs. Lists that left partners
    out at last compare all of their members that are not connected; the others
    have compared every pair, so no later pass reads them.
    """
    lists = _lists(keys).checkpoint()
    marks = keys.where("keys.mark is not null").select("id", "keys.size", "keys.mark").dropDuplicates(["id"]).checkpoint()
    stars = lists.where(_may_be_similar(percent, "own", "first")).select(F.col("first.id").alias("u"), F.col("own.id").alias("v"))
    links = _compared(_promising(stars, marks, percent), texts, words, percent)
    groups, partners, more = _connected(_light_links(keys, percent).union(links)), PARTNERS, True
    # The first member has been compared with all others, so a list of two has nothing left to compare.
    lists = lists.where("own.id <> first.id and entries > 2").select("shingle", "own.*")
    while more:
        pairs = _unconnected(lists, groups, marks, percent, partners)
        found, more = pairs.agg(F.count("*"), F.max(F.size("unfinished") > 0)).first()
        if found:
            links = _compared(pairs.select("u", "v"), texts, words, percent)
            found = links.count()
        if found:
            groups = _connected(groups.select(F.col("id").alias("u"), F.col("root").alias("v")).union(links))
        if found < MANY_LINKS:
            partners = ALL_PARTNERS
        if more:
            unfinished = pairs.select(F.explode("unfinished").alias("shingle")).distinct()
            lists = lists.join(broadcast_if_small(unfinished), "shingle", "left_semi").checkpoint()
    return groups


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = WORDS,
                   percent: int = PERCENT) -> DataFrame:
    """(key, n_shingles, component_id) for each row: the least key that links between similar texts reach.

    Letters A-Z are lowered and words end at ASCII white space. A text with
    fewer words than a shingle has is one shingle; one without words, or null,
    has none and stands alone. Copies of a text are one text here, so repeated
    rows and keys cost nothing and null keys yield to others of their group.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text")).withColumn(
        "id", F.struct(F.xxhash64("text").alias("a"), F.xxhash64(F.lit("again"), "text").alias("b")))
    limit, common, ranks = _order(texts, words, percent)
    keys = texts.select("key", "id", _keys_column(words, percent, limit, common, ranks).alias("keys")).checkpoint()
    rows = keys.select("key", "id", F.col("keys.size").alias("n_shingles"))
    rows = rows.join(_groups(keys, texts, words, percent), "id", "left")
    group = F.when(F.col("n_shingles") > 0, F.coalesce("root", "id"))
    least = rows.where("n_shingles > 0").groupBy(group.alias("group")).agg(F.min("key").alias("least"))
    return rows.withColumn("group", group).join(least, "group", "left").select(
        F.col("key").alias(key), F.col("n_shingles").cast("long"), F.coalesce("least", "key").alias("component_id"))


def jaccard_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of shingles of every document and the smallest doc_id that similar documents reach."""
    return similar_groups(read_corpus(spark, base_dir, "documents"))
