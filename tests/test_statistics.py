"""Hand-worked statistics: ANOVA, effects, residuals, quantiles, rounding, histograms, Poisson and DFFITS."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vendlens.functions import distributions as dist
from vendlens.operators import anova, describe


def test_unbalanced_anova(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", 7.0)], "g string, y double")
    r = anova.one_way_anova(df, "y", "g").first()
    assert (r.groups, r.n, r.df_between, r.df_within) == (2, 5, 1, 3)
    assert r.ss_between == pytest.approx(19.2) and r.ss_within == pytest.approx(4.0) and r.f == pytest.approx(14.4)
    # Upper F(1, 3) tail at 14.4, from the t distribution: t = sqrt(14.4) on 3 df.
    assert r.p_value == pytest.approx(0.03214, abs=1e-4)
    eff = {x.g: x for x in anova.anova_effects(df, "y", "g").collect()}
    assert eff["a"].grand == pytest.approx(4.0) and eff["a"].effect == pytest.approx(-2.0) and eff["b"].effect == pytest.approx(2.0)
    res = anova.anova_residuals(df, "y", "g").collect()
    by_group = {}
    for x in res:
        by_group.setdefault(x.g, []).append(x.residual)
    assert all(abs(sum(v)) < 1e-12 for v in by_group.values())


def test_anova_with_one_group_has_no_f(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0)], "g string, y double")
    r = anova.one_way_anova(df, "y", "g").first()
    assert r.f is None and r.p_value is None


def test_quartiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "v double")
    r = describe.profile(df, ["v"]).first()
    assert (r.q1, r.median, r.q3, r.nulls) == (1.75, 3.0, 5.5, 1)


def test_round_half_to_even(spark):
    df = spark.createDataFrame([(16.5,), (17.5,)], "x double")
    assert [r[0] for r in df.select(F.bround("x", 0).cast("bigint")).collect()] == [16, 18]


def test_pretty_step_and_histogram(spark):
    assert describe.pretty_step(29.0) == 1.0
    assert describe.pretty_step(31.0) == 2.0
    assert describe.pretty_step(1400.0) == 50.0
    df = spark.createDataFrame([(float(v),) for v in [-3, -1, 0, 2, 2, 9]], "r double")
    rows = describe.count_histogram(df, "r", bins=30).orderBy("lower").collect()
    assert sum(r["count"] for r in rows) == 6
    assert rows[0].lower < -3 <= rows[0].upper and rows[-1].lower < 9 <= rows[-1].upper


def test_density_histogram_sums_to_one(spark):
    df = spark.createDataFrame([(v,) for v in [15, 16, 16, 17, 30]], "volume bigint")
    rows = describe.density_histogram(df, "volume").collect()
    assert sum(r.density for r in rows) == pytest.approx(1.0)


def test_distribution_tails_match_table_values(spark):
    df = spark.createDataFrame([(1.959963984540054, 3.841458820694124, 0.975)], "z double, x double, p double")
    r = df.select(
        dist.normal_two_sided("z").alias("pz"), dist.chi2_upper("x", 1.0).alias("px"),
        dist.normal_quantile("p").alias("q"), dist.t_two_sided(F.lit(2.228138851986274), 10.0).alias("pt"),
        dist.f_upper(F.lit(4.964602743730712), 1.0, 10.0).alias("pf"),
    ).first()
    assert r.pz == pytest.approx(0.05) and r.px == pytest.approx(0.05) and r.q == pytest.approx(1.959963984540054)
    assert r.pt == pytest.approx(0.05) and r.pf == pytest.approx(0.05)


def test_gamma_family_columns(spark):
    xs = [0.05, 0.7, 1.0, 3.3, 12.0, 250.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    rows = df.select(
        dist.lgamma(F.col("x")).alias("lg"), dist.digamma(F.col("x")).alias("dg"), dist.trigamma(F.col("x")).alias("tg")
    ).collect()
    for x, r in zip(xs, rows):
        assert r.lg == pytest.approx(math.lgamma(x), rel=1e-12, abs=1e-12)
        h = 1e-5
        assert r.dg == pytest.approx((math.lgamma(x + h) - math.lgamma(x - h)) / (2 * h), rel=1e-6, abs=1e-6)
    euler = 0.5772156649015329
    assert rows[2].dg == pytest.approx(-euler, rel=1e-12) and rows[2].tg == pytest.approx(math.pi ** 2 / 6, rel=1e-12)
