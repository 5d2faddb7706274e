"""Store recommendations and their backtest against brute-force versions on small made-up baskets."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from fractions import Fraction

import pytest
from vendlens.plans import recommendations

BASKETS = "sequence_id bigint, event_id int, size int, items array<bigint>"
FLAVORS = "product_id bigint, product_name string, discontinued_on date"


def random_baskets(seed, stores=14, items=8, events=range(38, 47)):
    rng = random.Random(seed)
    return [(s, e, 1, sorted(rng.sample(range(1, items + 1), rng.randint(1, 2))))
            for s in range(1, stores + 1) for e in sorted(rng.sample(events, rng.randint(2, 5)))]


def expected(baskets, withdrawn, min_support=0.2):
    """{(store, product): (rank, antecedent, confidence, lift)} from all rules over all subsets of items."""
    stores = {}
    for store, event, _, items in baskets:
        stores.setdefault(store, []).append((event, frozenset(items)))
    n = len(stores)
    universe = sorted(set().union(*(items for b in stores.values() for _, items in b)))

    def held(a):
        return {s for s, b in stores.items() if any(a <= items for _, items in b)}

    def follows(a, b):
        return {s for s, x in stores.items() if any(a <= i and b <= j and e < f for e, i in x for f, j in x)}

    rules = []
    for size in range(1, len(universe) + 1):
        for a in itertools.combinations(universe, size):
            for b in universe:
                ab = len(follows(set(a), {b}))
                if ab >= min_support * n and ab:
                    confidence = Fraction(ab, len(held(set(a))))
                    lift = confidence / Fraction(len(held({b})), n)
                    if lift >= Fraction(11, 10):
                        rules.append((-confidence, size, a, b, lift))
    result = {}
    for store, b in stores.items():
        owned = set().union(*(items for _, items in b))
        best = {}
        for rule in sorted(rules):
            if rule[3] not in owned and rule[3] not in withdrawn and store in held(set(rule[2])):
                best.setdefault(rule[3], rule)
        order = sorted(best.values(), key=lambda x: (x[0], -x[4], x[3]))
        result |= {(store, p): (rank + 1, list(a), float(-c), float(lift)) for rank, (c, _, a, p, lift) in enumerate(order)}
    return result


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_recommendations_equal_the_best_of_all_rules(spark, seed):
    rows = random_baskets(seed)
    withdrawn = spark.createDataFrame([(2,)], "product_id bigint")
    got = recommendations.next_products_from(spark.createDataFrame(rows, BASKETS), withdrawn, 0.2).collect()
    want = expected(rows, {2})
    assert want and {(r.store_id, r.product_id) for r in got} == want.keys() and len(got) == len(want)
    for r in got:
        rank, antecedent, confidence, lift = want[r.store_id, r.product_id]
        assert (r["rank"], r.antecedent) == (rank, antecedent)
        assert (r.confidence, r.lift) == pytest.approx((confidence, lift))


def flavors(spark, dates):
    return spark.createDataFrame([(p, f"flavor {p}", dates.get(p)) for p in range(1, 9)], FLAVORS)


@pytest.mark.parametrize("seed", [10, 13])
def test_backtest_equals_a_count_of_all_pairs(spark, seed):
    rows = random_baskets(seed, stores=20, events=range(34, 46))
    dates = {1: dt.date(2020, 6, 30), 3: dt.date(2020, 7, 1)}
    got = recommendations.backtest_from(spark.createDataFrame(rows, BASKETS), flavors(spark, dates), min_support=0.2).collect()
    early = [r for r in rows if r[1] <= 42]

    def bought(part):
        return {(s, i) for s, _, _, items in part for i in items}

    had, taken = bought(early), bought([r for r in rows if r[1] > 42])
    judged = {s for s, _ in had} & {s for s, _ in taken}
    pairs = {(s, p) for s in judged for p in {i for _, i in had} - {1}} - had
    ranks = {}
    for (store, product), (rank, *_) in expected(early, {1}).items():
        if store in judged:
            ranks.setdefault(rank, []).append((store, product) in taken)
    assert ranks and {r["rank"]: (r.recommendations, r.hits, r.hit_rate) for r in got} == {
        k: (len(v), sum(v), sum(v) / len(v)) for k, v in ranks.items()}
    assert {r.base_rate for r in got} == {len(pairs & taken) / len(pairs)}


def test_later_baskets_leave_recommendations_as_they_are(spark):
    rows = random_baskets(13, stores=20, events=range(34, 46))
    moved = [r if r[1] <= 42 else (r[0], r[1], 1, [9 - i for i in r[3]]) for r in rows]
    counts = [{r["rank"]: r.recommendations for r in recommendations.backtest_from(
        spark.createDataFrame(x, BASKETS), flavors(spark, {}), min_support=0.2).collect()} for x in (rows, moved)]
    assert counts[0] and counts[0] == counts[1]


def test_no_baskets_give_no_recommendations(spark):
    none = spark.createDataFrame([], BASKETS)
    assert recommendations.backtest_from(none, flavors(spark, {})).count() == 0
