"""Pairs of products against a plain count over all pairs of every visit."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from starloom.plans.baskets import products_viewed_together


def counted(visits, least):
    single = Counter(p for held in visits.values() for p in held)
    pairs = Counter(pair for held in visits.values() for pair in combinations(sorted(held), 2))
    return {
        (a, b): (n, single[a], single[b], pytest.approx(n * len(visits) / (single[a] * single[b])))
        for (a, b), n in pairs.items()
        if n >= least
    }


def found(spark, visits, least, block_products=500):
    rows = [(v, p) for v, held in visits.items() for p in held]
    pairs = products_viewed_together(spark.createDataFrame(rows, "visit string, product_id string"), least, block_products)
    rows = pairs.collect()
    assert len({(r.product_a, r.product_b) for r in rows}) == len(rows)
    return {(r.product_a, r.product_b): (r.visits, r.visits_a, r.visits_b, r.lift) for r in rows}


@pytest.mark.parametrize("least", [1, 2, 4])
def test_pairs_equal_a_plain_count(spark, least):
    rng = random.Random(least)
    products = ["", "é", "Z", "a", *map(str, range(60))]
    visits = {f"v{i}": set(rng.sample(products, rng.choice([1, 2, 3, 8]))) for i in range(80)}
    visits |= {"crawler": set(products), "second crawler": set(products[:50])}
    assert found(spark, visits, least, block_products=7) == counted(visits, least)


def test_no_visits_give_no_pairs(spark):
    assert found(spark, {}, 2) == {}
    assert found(spark, {"v": {"1", "2"}}, 2) == {}
