"""Tiers found from the data against a plain loop over the products."""

from __future__ import annotations

import statistics

import pytest

from tests.conftest import data_dir
from vendlens.operators import anova
from vendlens.plans import tiers

SCHEMA = "product_id bigint, cases double"


def anova_p(spark, a, b):
    """p-value of the overall test on just two groups."""
    rows = [(0, float(x)) for x in a] + [(1, float(x)) for x in b]
    return anova.one_way_anova(spark.createDataFrame(rows, SCHEMA), "cases", "product_id").first().p_value


def expected(spark, cases):
    """{product: (tier, leader, months, mean, p_value)}, one product after the other."""
    means = {p: statistics.fmean(x) for p, x in cases.items()}
    result, tier, leader = {}, 0, None
    for p in sorted(cases, key=lambda p: (-means[p], p)):
        value = anova_p(spark, cases[leader], cases[p]) if leader is not None else None
        if leader is None or (value < 0.05 if value is not None else means[p] != means[leader]):
            tier, leader = tier + 1, p
        result[p] = (tier, leader, len(cases[p]), means[p], value)
    return result


CASES = {
    "separate and close": {1: [10.0, 11, 12], 2: [10.0, 11, 12.5], 3: [1.0, 2, 3], 4: [2.0, 2, 2.5], 5: [30.0, 31]},
    "ties": {9: [4.0, 6], 2: [5.0, 5], 7: [6.0, 4], 1: [5.0]},
    "no variance": {1: [3.0], 2: [3.0], 3: [2.0], 4: [2.0, 2.0], 5: [1.0, 1.0]},
    "one product": {4: [1.0, 2.0]},
}


@pytest.mark.parametrize("cases", CASES.values(), ids=CASES)
def test_tiers_equal_a_plain_loop(spark, cases):
    rows = [(p, float(x)) for p, xs in cases.items() for x in xs]
    groups = anova.group_moments(spark.createDataFrame(rows, SCHEMA).repartition(3), "cases", ["product_id"])
    got = {r.product_id: tuple(r)[1:] for r in anova.leader_tiers(groups, "product_id").collect()}
    want = expected(spark, cases)
    assert got.keys() == want.keys()
    for p, row in want.items():
        assert got[p] == pytest.approx(row), p


def test_no_products_give_no_tiers(spark):
    groups = anova.group_moments(spark.createDataFrame([], SCHEMA), "cases", ["product_id"])
    assert anova.leader_tiers(groups, "product_id").count() == 0


def test_tiers_of_the_tables_have_no_gaps_and_follow_the_means(spark):
    rows = sorted(tiers.derived_product_tiers(spark, data_dir("sf0.01")).collect(), key=lambda r: (r.tier, -r.mean_cases))
    assert [r.mean_cases for r in rows] == sorted((r.mean_cases for r in rows), reverse=True)
    assert sorted({r.tier for r in rows}) == list(range(1, rows[-1].tier + 1))
    assert all((r.p_value < 0.05) == (r.leader == r.product_id) for r in rows[1:] if r.p_value is not None)
