"""Regressions of area shares on product shares: which products and areas count, and fits that have no maximum."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tests.conftest import data_dir
from vendlens.plans import area_mix
from vendlens.plans.area_mix import MODELLED_CODES, share_column
from vendlens.sources.tables import schema_of

CODES = [share_column(c) for c in MODELLED_CODES]
TERMS = {"(Intercept)", *MODELLED_CODES, "(phi)"}


@pytest.mark.parametrize("query,responses", [(area_mix.composition_on_mix, area_mix.SHARES),
                                             (area_mix.indicators_on_mix, area_mix.INDICATORS)])
def test_each_response_has_its_ten_terms_with_estimates(spark, query, responses):
    rows = query(spark, data_dir("sf0.01")).collect()
    assert {(r.response, r.term) for r in rows} == {(x, t) for x in responses for t in TERMS} and len(rows) == 10 * len(responses)
    assert all(r.n > 10 and r.loglik is not None and r.estimate is not None for r in rows)


def test_modelled_products_count_in_any_category_and_shares_add_up_by_code(spark):
    products = [(i, "x", None if i == 1 else "SUPPLIES", code, 1.0, None) for i, code in enumerate(MODELLED_CODES, 1)]
    products += [(20, "x", "FLAVOR CASE", "FP-02", 1.0, None), (21, "x", "SUPPLIES", "FP-99", 1.0, None),
                 (22, "x", "FLAVOR CASE", "FP-50", 1.0, None)]
    day, load = dt.date(2018, 5, 1), dt.datetime(2018, 5, 2)
    lines = [(i, "i", 1, product[0], day, 1.0, 1.0, "web", load) for i, product in enumerate(products)]
    outlets = spark.createDataFrame([(1, "00501")], "store_id bigint, zip string")
    groups = area_mix.area_product_groups_from(
        spark.createDataFrame(lines, schema_of("flavor_lines")), spark.createDataFrame(products, schema_of("flavors")), outlets, MODELLED_CODES)
    shares = area_mix.modelled_shares_from(area_mix.area_product_mix_from(groups)).collect()
    assert [tuple(r) for r in shares] == [("00501", *(pytest.approx(0.2 if c == "FP-02" else 0.1) for c in MODELLED_CODES))]
    without_one = groups.where("product_code != 'FP-03'")
    assert area_mix.modelled_shares_from(area_mix.area_product_mix_from(without_one)).count() == 0


def areas(n, seed=1):
    """Made-up product shares of n areas; the last product's share is twice the one before it."""
    shares = np.random.default_rng(seed).uniform(0.01, 0.1, (n, len(CODES)))
    shares[:, -1] = 2 * shares[:, -2]
    return shares


def test_collinear_terms_and_responses_without_a_maximum(spark):
    shares = areas(60)
    rng = np.random.default_rng(2)
    rows = [(str(i), *map(float, x), float(rng.uniform(0.2, 0.8)), 0.25, float(1 / (1 + math.exp(x[0] - 3 * x[1]))))
            for i, x in enumerate(shares)]
    table = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in ["zip", *CODES, "noisy", "constant", "exact"]).replace(
        "zip double", "zip string"))
    got = area_mix.responses_on_mix_from(table.select("zip", "noisy", "constant", "exact"), ("noisy", "constant", "exact"),
                                         table.select("zip", *CODES)).collect()
    rows = {(r.response, r.term): r for r in got}
    assert len(got) == len(rows) == 30
    for r in got:
        missing = r.response != "noisy" or r.term == "FP-08"
        assert [x is None for x in (r.estimate, r.std_error, r.z, r.p_value)] == [missing] * 4, r
        assert r.n == 60 and (r.loglik is None) == (r.response != "noisy")


def test_fewer_areas_than_terms_have_no_maximum_and_no_areas_keep_their_rows(spark):
    for n in (5, 0):
        rows = [(str(i), *map(float, x), 0.1 + i / 10) for i, x in enumerate(areas(n))]
        table = spark.createDataFrame(rows, "zip string, " + ", ".join(f"{c} double" for c in CODES) + ", y double")
        got = area_mix.responses_on_mix_from(table.select("zip", "y"), ("y",), table.select("zip", *CODES)).collect()
        assert {r.term for r in got} == TERMS and all(r.n == n and r.estimate is None and r.loglik is None for r in got)
