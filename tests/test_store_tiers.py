"""Product swaps against a plain loop, and laws of the tests within stores."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import data_dir
from vendlens.plans import cohorts, sales, store_tiers, tiers
from vendlens.sources.tables import Tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_swaps_equal_a_plain_loop(spark, scale):
    source = data_dir(scale)
    ranked = {r.product_id: r for r in tiers.derived_product_tiers(spark, source).collect()}
    flavors = {r.product_id: r for r in Tables(spark, source).flavors.collect()}
    cases = defaultdict(lambda: defaultdict(float))
    for r in sales.case_sales(spark, source).where("year(month) = 2020").collect():
        cases[r.store_id][r.product_id] += r.quantity
    want = set()
    for store in {r.store_id for r in cohorts.stable_cohort_tiers(spark, source).collect()}:
        held = [p for p, n in cases[store].items() if n > 0 and p in ranked]
        if not held:
            continue
        worst = min(held, key=lambda p: (ranked[p].mean_cases, -p))
        better = [p for p in ranked if p not in held and ranked[p].tier < ranked[worst].tier and flavors[p].discontinued_on is None]
        better.sort(key=lambda p: (-ranked[p].mean_cases, p))
        want |= {(store, i, p, flavors[p].product_name.strip(" "), ranked[p].tier, worst, ranked[worst].tier)
                 for i, p in enumerate(better, 1)}
    got = store_tiers.store_product_swaps(spark, source).collect()
    assert {(r.store_id, r.rank, r.product_id, r.product_name, r.tier, r.replaces, r.replaces_tier) for r in got} == want
    assert len(got) == len(want)
    assert all(r.mean_cases >= ranked[r.replaces].mean_cases for r in got)


def test_a_constant_per_store_changes_only_the_store_sum(spark):
    cells = [(s, p, float((s * 7 + p * p) % 5)) for s in (1, 2, 3) for p in (1, 2, 3)]
    groups = spark.createDataFrame([("t", 1, "a"), ("t", 2, "a"), ("t", 3, "b"), ("one", 1, "a")], "test string, product_id bigint, group string")
    stores = spark.createDataFrame([(1,), (2,), (3,)], "store_id bigint")
    found = []
    for shift in (0, 100):
        rows = spark.createDataFrame([(s, p, c + shift * s) for s, p, c in cells], "store_id bigint, product_id bigint, cases double")
        (row,) = store_tiers.tier_tests_by_store_from(stores, rows, groups).collect()
        found.append(row)
    a, b = found
    assert (a.test, a.stores, a.products, a.df_group, a.df_residual) == ("t", 3, 3, 1, 5)
    assert (a.ss_group, a.ss_residual, a.f, a.p_value) == pytest.approx((b.ss_group, b.ss_residual, b.f, b.p_value), rel=1e-8)
    assert b.ss_store > a.ss_store


def test_no_residual_means_no_test(spark):
    groups = spark.createDataFrame([("t", 1, "1"), ("t", 2, "2")], "test string, product_id bigint, group string")
    stores = spark.createDataFrame([(1,), (2,)], "store_id bigint")
    cells = spark.createDataFrame([(1, 1, 0.1), (2, 1, 0.1)], "store_id bigint, product_id bigint, cases double")
    (row,) = store_tiers.tier_tests_by_store_from(stores, cells, groups).collect()
    assert row.ss_residual == 0 and row.f is None and row.p_value is None
