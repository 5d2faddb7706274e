"""Effects within stores against a regression on indicator columns, and forecasts against later reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import data_dir
from vendlens.operators.panel import two_way_effect
from vendlens.plans import forecast, sales, store_history
from vendlens.sources.store_months import clean_panel_from
from vendlens.sources.tables import Tables

ROWS = "machines bigint, store_id bigint, month date, products bigint, cpm double"


def by_indicators(rows):
    """Estimate and standard error from a plain regression with one column per store and month."""
    stores, months = sorted({r[1] for r in rows}), sorted({r[2] for r in rows})
    effects = np.array([[r[1] == s for s in stores] + [r[2] == m for m in months] for r in rows], float)
    x, y = np.array([r[3] for r in rows], float), np.array([r[4] for r in rows])
    x, y = (v - effects @ np.linalg.lstsq(effects, v, rcond=None)[0] for v in (x, y))
    estimate = x @ y / (x @ x)
    per_store = [sum((x * (y - estimate * x))[[r[1] == s for r in rows]]) for s in stores]
    return estimate, np.sqrt(np.square(per_store).sum()) / (x @ x)


def fit(spark, rows):
    return {r.machines: r for r in two_way_effect(
        spark.createDataFrame(rows, ROWS), "cpm", "products", unit="store_id", period="month", by="machines").collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_effect_equals_regression_on_indicators(spark, scale):
    source = data_dir(scale)
    rows = store_history.monthly_assortment(
        sales.case_sales(spark, source), clean_panel_from(Tables(spark, source).outlet_months)).where(
        "stable and cpm is not null and machines in (1, 2)").select("machines", "store_id", "month", "products", "cpm").collect()
    got = {r.machines: r for r in store_history.assortment_effect(spark, source).collect()}
    assert set(got) == {r.machines for r in rows}
    for machines, r in got.items():
        own = [tuple(x) for x in rows if x.machines == machines]
        assert (r.stores, r.n) == (len({x[1] for x in own}), len(own))
        if r.std_error is not None:
            assert (r.estimate, r.std_error) == pytest.approx(by_indicators(own), rel=1e-6)
            assert r.z == pytest.approx(r.estimate / r.std_error)


def test_constants_change_nothing_and_explained_predictors_have_no_slope(spark):
    months = [dt.date(2020, m, 1) for m in range(1, 7)]
    rng = np.random.default_rng(3)
    rows = [(1, s, m, int(rng.integers(9)), float(rng.normal())) for s in range(5) for m in months if rng.random() < 0.8]
    moved = [(g, s, m, x, y + 50.0 * s + 9.0 * m.month) for g, s, m, x, y in rows]
    explained = [(2, s, m, s + m.month, y) for _, s, m, _, y in rows]
    few = [(3, s, m, x, y) for _, s, m, x, y in rows if s < 2]
    got, again = fit(spark, rows + explained + few), fit(spark, moved)
    assert (got[1].estimate, got[1].std_error) == pytest.approx(by_indicators(rows), rel=1e-9)
    assert (again[1].estimate, again[1].std_error) == pytest.approx((got[1].estimate, got[1].std_error), rel=1e-8)
    assert (got[2].estimate, got[2].std_error, got[2].z, got[2].p_value) == (None,) * 4
    assert got[3].estimate is not None and got[3].std_error is None and got[3].p_value is None


def test_forecast_beats_the_last_volume(spark):
    rows = forecast.store_volume_forecast(spark, data_dir("sf0.1")).collect()
    assert len(rows) == len({(r.store_id, r.month) for r in rows}) == 6 * len({r.store_id for r in rows})
    assert all(r.forecast is not None and r.forecast >= 0 for r in rows)
    judged = [r for r in rows if r.actual is not None]
    assert len(judged) >= 1000
    assert sum(abs(r.forecast - r.actual) for r in judged) <= 0.9 * sum(abs(r.last_volume - r.actual) for r in judged)


def test_later_reports_change_only_what_was_reported(spark):
    months = Tables(spark, data_dir("odd")).outlet_months
    before = forecast.store_volume_forecast_from(months.where("reported_at < '2021-01-01'")).drop("actual").collect()
    after = forecast.store_volume_forecast_from(months).drop("actual").collect()
    key = lambda r: (r.store_id, r.month)
    assert sorted(map(key, before)) == sorted(map(key, after))
    for a, b in zip(sorted(before, key=key), sorted(after, key=key)):
        assert (a.forecast, a.last_volume) == pytest.approx((b.forecast, b.last_volume))
