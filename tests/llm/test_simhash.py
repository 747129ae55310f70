"""Near-duplicate groups against a comparison of all pairs."""

import random

import xxhash
from pyspark.sql import functions as F

from clickpulse.llm.components import connected_components
from clickpulse.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, simhash_groups


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [words[i:i + 3] for i in range(len(words) - 2)] or ([words] if words else [])
    hashes = [xxhash.xxh64(b" ".join(g), seed=42).intdigest() for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(marks, distance=3):
    """The least member of each mark's group, by comparing all pairs."""
    least = {m: m for m in marks}
    changed = True
    while changed:
        changed = False
        for a in marks:
            best = min(least[b] for b in marks if bin((a ^ b) & (1 << 64) - 1).count("1") <= distance)
            if best < least[a]:
                least[a], changed = best, True
    return least


def test_fingerprint_bits():
    for text in [None, "", " \t", "One", "a b", "A b\x0bc a b c d É é", "x y z " * 300]:
        assert fingerprint(text.encode() if text else None) == plain_fingerprint(text)


def test_fingerprint_hash_is_the_engines_own(spark):
    assert spark.range(1).select(F.xxhash64(F.lit("to be or"))).first()[0] % (1 << 64) == fingerprint(b"To be or")


def test_groups_equal_those_of_all_pairs(spark):
    random.seed(4)
    marks = {0}
    for _ in range(12):
        centre = random.getrandbits(64)
        marks |= {centre}
        for _ in range(14):
            mark = random.choice(sorted(marks)) if random.random() < 0.3 else centre
            for bit in random.sample(range(64), random.randint(1, 5)):
                mark ^= 1 << bit
            marks.add(mark)
    # One group of close marks that is longer than a short run.
    marks |= {random.getrandbits(3) << 50 | 1 << random.randrange(20) | 1 << random.randrange(20) for _ in range(90)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    rows = spark.createDataFrame([(m, m) for m in signed] * 2, "id long, mark long")
    found = {r.mark: r.least for r in near_duplicate_groups(rows, "id", "mark").collect()}
    assert found == reachable(signed)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 150), (150, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in [*range(100, 160), 200]}}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, "a"), (3, text.upper(), "b"), (9, text + " more", "c"), (None, text, "d"),
            (1, None, "e"), (2, "", "f"), (4, "quite another text here", "g"), (4, "quite another text here", "g"),
            (None, "a text without any key", "h")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark_ string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.mark_ for r in kept.collect()) == ["b", "e", "g", "h"]
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_query_on_small_documents(spark, tmp_path):
    docs = spark.createDataFrame([(8, "one two three"), (6, "ONE two\nthree"), (7, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(spark, str(tmp_path)).collect()}
    mark = f"{plain_fingerprint('one two three'):016x}"
    assert found == {8: (mark, 6), 6: (mark, 6), 7: ("0" * 16, 7)}
