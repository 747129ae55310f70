"""Periodic runs of words against a search of every start and period."""

import random

from hypothesis import given, settings, strategies as st

from clickpulse.llm import word_runs
from clickpulse.llm.word_runs import run_digests, with_word_runs


def plain_runs(words):
    """Runs by definition: for each period, the longest stretches where words one period apart are equal."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def results(texts):
    rows = list(word_runs._results([text.encode().split() for text in texts]))
    return [([tuple(run.values()) for run in runs], strongest, collapsed.decode()) for runs, strongest, collapsed in rows]


def check(texts):
    for text, (runs, strongest, collapsed) in zip(texts, results(texts), strict=True):
        assert runs == sorted(plain_runs(text.split()), key=lambda run: (run[0], run[2]))
        assert collapsed == plain_collapse(text.split(), runs)
        if runs:
            best = max(length / period for _, length, period in runs)
            assert strongest == min(i for i, (_, length, period) in enumerate(runs) if length / period == best)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab ", max_size=60), min_size=1, max_size=4))
def test_runs_of_short_texts(texts):
    check([" ".join(text) for text in texts])


def test_runs_of_repeated_phrases():
    pick, texts = random.Random(3), []
    for _ in range(60):
        words = []
        for _ in range(pick.randrange(1, 5)):
            phrase = [pick.choice("abcde") for _ in range(pick.randrange(1, 9))]
            words += (phrase * pick.randrange(1, 12))[:pick.randrange(1, 70)]
        texts.append(" ".join(words))
    check(texts)


def test_a_very_long_run_is_found_quickly():
    assert results([" ".join(["x"] * 150_000)])[0] == ([(0, 150_000, 1)], 0, "x")


def test_null_empty_and_extra_columns(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "say  it\nsay it say it say it say", "c"), (None, "say it", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word_runs string")
    found = {r.doc_id: (r.runs, r.strongest, r.collapsed, r.word_runs) for r in with_word_runs(docs).collect()}
    assert found[1] == ([], None, "", "a") and found[2] == ([], None, "", "b") and found[None] == ([], None, "say it", "c")
    assert [tuple(run) for run in found[3][0]] == [(0, 9, 2)] and found[3][2] == "say it"
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert digests[3][1:6] == (1, 0, 9, 2, 4500) and digests[1][1:6] == (0, None, None, None, None)
    assert run_digests(docs.limit(0)).count() == 0
