"""Products viewed together against all pairs, with sessions that hold many products."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from clickmart.operators.related import related_products


@pytest.mark.parametrize("long_session", [0, 4, 12, 1_000])
def test_equals_all_pairs(spark, long_session):
    draw = random.Random(3)
    sessions = {f"s{k}": draw.sample(range(60), draw.choice((1, 2, 3, 5, 9, 20))) for k in range(60)}
    sessions["every product"] = range(60)
    sessions["again"] = range(60)
    rows = [("view", s, p) for s, products in sessions.items() for p in products]
    rows += rows[:50] + [("view", None, 1), ("view", "s1", None), ("cart", "only carts", 1), ("cart", "only carts", 2)]
    events = spark.createDataFrame(rows, "event_type string, user_session string, product_id bigint")
    together = defaultdict(Counter)
    for products in sessions.values():
        for a, b in permutations(set(products), 2):
            together[a][b] += 1
    wanted = {(a, rank + 1, b, n) for a, others in together.items() for rank, (b, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0]))[:10])}
    assert {tuple(r) for r in related_products(events, long_session=long_session).collect()} == wanted
