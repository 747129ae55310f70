"""Benchmark passages found by the index against a scan of every window."""

import hashlib
import random
import re

import numpy as np

from clickpulse.llm.fm_index import FmIndex, PhraseSet, benchmark_hits, document_contamination, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(text, items, window=13):
    """(words, hit words, items) by comparing every window."""
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        n = min(window, len(other))
        grams = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i:i + n]) in grams:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(str(i) for i in found if i is not None)


def test_index_finds_every_occurrence():
    random.seed(2)
    for size, alphabet in ((1, 1), (40, 1), (300, 2), (3000, 5)):
        symbols = np.array([random.choice([*range(alphabet + 1)] if random.random() < 0.3 else [1]) for _ in range(size)])
        symbols[-1] = 0
        phrases = PhraseSet([])
        wanted = [[random.randint(1, alphabet) for _ in range(n)] for n in (1, 1, 2, 3, 3, 4, 5)]
        wanted = sorted({tuple(w) for w in wanted})
        phrases.lengths = np.array([len(w) for w in wanted])
        phrases.words = np.array([[0] * (13 - len(w)) + list(w) for w in wanted])
        found = sorted(zip(*(x.tolist() for x in FmIndex(symbols, alphabet).search(phrases))))
        text = symbols.tolist()
        assert found == [(p, i) for p, w in enumerate(wanted) for i in range(size) if text[i:i + len(w)] == list(w)]


def corpus():
    random.seed(3)
    vocabulary = ["the", "of", "é", "Zug", "x1", "to", "and", "is"]
    items = [(i, " ".join(random.choice(vocabulary) for _ in range(random.choice([1, 3, 12, 13, 20, 40])))) for i in range(2, 12)]
    items += [(20, "the, Of: é!"), (21, ""), (22, None), (23, "--"), (None, "to to to"), (2, "x1 x1 x1 x1")]
    texts = [None, "", "...", "The"]
    for _ in range(60):
        text = " ".join(random.choice(vocabulary + ["other", "words\n"]) for _ in range(random.randint(1, 80)))
        passage = random.choice(items)[1] or ""
        texts.append(f"{text} {passage.upper() if random.random() < 0.5 else passage}, {text}")
    texts.append("long " * 5000 + items[3][1])
    return list(enumerate(texts)) + [(5, texts[5])], items


def test_hits_equal_a_full_scan(spark):
    texts, items = corpus()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumnRenamed("doc_id", "hits")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"block_bytes": 60, "shard_words": 100}):
        found = benchmark_hits(docs, benchmark, "out", **options).collect()
        assert len(found) == len(texts)
        for row in found:
            n, hit, ids = scan(row.text, items)
            assert (row.out.n_words, row.out.n_hit, row.out["items"]) == (n, hit, ids)
            assert sum(s.end - s.start for s in row.out.spans) == hit


def test_contaminated_texts_go_and_others_stay(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(30))
    rows = [(1, passage, "a"), (2, "clean text", "b"), (3, None, "c"), (4, passage + " filler" * 900, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hits_ string")
    benchmark = spark.createDataFrame([(10, passage), (9, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    unnamed = spark.createDataFrame([(None, passage)], benchmark.schema)
    assert sorted(r.doc_id for r in drop_contaminated(docs, unnamed).collect()) == [2, 3, 4]
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in document_contamination(spark, str(tmp_path)).collect()}
    assert (found[1].n_items, found[1].n_hit, found[1].contaminated) == (2, 30, True)
    assert found[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert (found[4].n_hit, found[4].contaminated) == (30, False)
