"""Related products do not depend on which sessions count as wide."""

import random

import pytest

from clickpulse.operators.related import related_products
from tests.helpers import events_df


def _brute_force(baskets, n):
    of = {}
    for i, basket in enumerate(baskets):
        for p in basket:
            of.setdefault(p, set()).add(i)
    rows = set()
    for a in of:
        ranked = sorted((-len(of[a] & of[b]) / len(of[a] | of[b]), -len(of[a] & of[b]), b) for b in of if b != a and of[a] & of[b])
        rows |= {(a, rank, b, -common, -score) for rank, (score, common, b) in enumerate(ranked[:n], 1)}
    return rows


@pytest.mark.parametrize("wide", [0, 3, 8, 1000])
def test_wide_sessions_give_the_same_result(spark, wide):
    draw = random.Random(5)
    baskets = [set(draw.sample(range(40), draw.choice([1, 2, 3, 5, 9, 30]))) for _ in range(30)] + [set(range(20, 60))]
    # Two sessions of one id, an hour apart, hold two baskets.
    events = events_df(spark, [
        dict(session_id=f"s{i // 2}", product_id=p, event_type="CLICK", t=3600 * (i % 2) + draw.randrange(60))
        for i, basket in enumerate(baskets) for p in sorted(basket) for _ in range(draw.choice([1, 2]))])
    got = related_products(events, n=3, wide=wide).collect()
    assert {tuple(r) for r in got} == _brute_force(baskets, 3) and len(got) == len(set(got))
