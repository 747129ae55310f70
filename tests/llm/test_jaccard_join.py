"""Groups of similar shingle sets against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickpulse.llm import jaccard_join
from clickpulse.llm.jaccard_join import jaccard_groups, least_differences, light_limit, parity_mark, similar_groups


def plain_set(text, width=4):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def plain_groups(rows, percent=85):
    """{(key, text): (set size, least key)} by comparing all pairs of distinct texts."""
    texts = list({t for _, t in rows})
    sets, root = [plain_set(t) for t in texts], list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, left in enumerate(sets):
        for j in range(i):
            shared = len(left & sets[j])
            if shared and 100 * shared >= percent * len(left | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for key, text in rows:
        group = find(texts.index(text))
        if key is not None:
            least[group] = min(key, least.get(group, key))
    return {(k, t): (len(plain_set(t)), least.get(find(texts.index(t))) if plain_set(t) else k) for k, t in rows}


def made_up_rows(seed):
    """Short and long texts with edits, copies and a passage that many texts share; made up for the test."""
    pick = random.Random(seed)
    passage = " ".join(f"law{i}" for i in range(30))
    texts = [None, "", " \t", "One", "one", "one two", "a b c d", "A  b\nc d", passage]
    for size in [5, 8, 9, 12, 13, 14, 17, 20, 40, 120]:
        base = [f"w{pick.randrange(5000)}" for _ in range(size)]
        for _ in range(9):
            words = list(base)
            for _ in range(pick.randrange(4)):
                at = pick.randrange(len(words))
                words[at:at + 1] = pick.choice([[], [f"x{pick.randrange(9)}"], [words[at], "more"]])
            texts.append(" ".join(words) + (" " + passage if pick.random() < 0.2 else ""))
    # Near copies of one text, each with an edit of its own.
    base = [f"n{i}" for i in range(80)]
    texts += [" ".join(base[:i] + [f"own{i}"] + base[i + 1:]) for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + pick.choices(rows, k=20) + [(None, texts[20]), (None, "no key at all here"), (3, texts[-1])]


def check(spark, rows, **options):
    found = similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), **options)
    expected = plain_groups(rows)
    assert (Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect())
            == Counter((k, *expected[k, t]) for k, t in rows))


def test_groups_equal_those_of_all_pairs(spark):
    check(spark, made_up_rows(1))


def test_order_of_shingles_and_light_limit_do_not_change_groups(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SAMPLE_TEXTS", 20)
    monkeypatch.setattr(jaccard_join, "PAIRS_PER_COPY", 5)
    monkeypatch.setattr(jaccard_join, "LIST_PART", 7)
    monkeypatch.setattr(jaccard_join, "PAIRS_AT_ONCE", 9)
    monkeypatch.setattr(jaccard_join, "light_limit", lambda sizes, percent: 0)
    check(spark, made_up_rows(2))


def test_members_left_out_at_first_are_compared_later(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTNERS", 1)
    monkeypatch.setattr(jaccard_join, "MANY_LINKS", 3)
    monkeypatch.setattr(jaccard_join, "light_limit", lambda sizes, percent: 0)
    check(spark, made_up_rows(3))


def test_later_passes_read_only_lists_that_left_members_out(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PARTNERS", 2)
    monkeypatch.setattr(jaccard_join, "light_limit", lambda sizes, percent: 0)
    members, of = [], jaccard_join._unconnected

    def counted(lists, *others):
        members.append(lists.count())
        return of(lists, *others)

    monkeypatch.setattr(jaccard_join, "_unconnected", counted)
    check(spark, made_up_rows(4))
    assert len(members) > 1 and members[1] < members[0] / 2


def test_few_jobs_for_a_small_table(spark):
    # The plans and metrics of all jobs stay in the driver's memory.
    docs = spark.createDataFrame(made_up_rows(1), "doc_id long, text string").localCheckpoint()
    spark.sparkContext.setJobGroup("few jobs", "groups of a small table")
    try:
        similar_groups(docs).collect()
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few jobs")) <= 160
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_member_that_asks_and_answers_meets_each_other_once():
    mark = parity_mark(np.arange(300))
    # The third only answers and the last only asks; members of one root are connected already.
    rows = [(7, 1, True, True, 1), (7, 2, True, True, 2), (7, 3, False, True, 3), (7, 4, True, True, 1), (7, 5, True, False, 5), (8, 6, True, True, 6)]
    members = pd.DataFrame([{"part": part, "shingle": part, "a": a, "b": 0, "root_a": root, "root_b": 0, "size": 300, "place": 0,
                             "mark": mark, "outer": asks, "asks": asks, "answers": answers} for part, a, asks, answers, root in rows])
    found = pd.concat(jaccard_join._list_pairs(members, 85, 9))
    assert sorted(zip(found["ua"], found["va"])) == [(1, 2), (1, 3), (2, 3), (2, 4), (4, 3), (5, 3)]


def test_light_limit_follows_cost():
    # Up to 13 shingles a set has about one subset for each shingle; beyond, their number jumps.
    assert 10 <= light_limit(Counter({10: 5, 13: 5, 14: 5, 200: 1}), 85) <= 13


def test_parity_marks_never_exceed_the_difference():
    def least(*sets):
        left, right = (np.frombuffer(parity_mark(np.array(sorted(s), "i8")), "u1") for s in sets)
        return least_differences(left[None], right[None])[0]

    pick = random.Random(5)
    for size in [1, 40, 250, 300, 3000]:
        left = {pick.getrandbits(60) for _ in range(size)}
        right = {h for h in left if pick.random() > 0.2} | {pick.getrandbits(60) for _ in range(size // 3)}
        assert least(left, right or left) <= len(left ^ (right or left))
    assert least(range(600), range(600, 1200)) > 300


def test_query_takes_extra_columns_and_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(2, "p q r s t", 1), (1, "P q r s  t", 2), (5, None, 3)], "doc_id long, text string, id int")
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.where(F.lit(False)).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert {tuple(r) for r in jaccard_groups(spark, f"{tmp_path}/some").collect()} == {(2, 2, 1), (1, 2, 1), (5, 0, 5)}
    assert jaccard_groups(spark, f"{tmp_path}/none").collect() == []
