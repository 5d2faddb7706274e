"""Coverage of store months and assortment trends: laws, and regressions against NumPy."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import data_dir
from tests.sqlcheck import assert_same_rows
from vendlens.plans import sales, store_history
from vendlens.sources.store_months import clean_panel_from
from vendlens.sources.tables import Tables

LINES = "line_id bigint, store_id bigint, product_id bigint, product_name string, month date, quantity double"
PANEL = "store_id bigint, month date, start_date date, machines bigint, has_data_ok boolean, bundle boolean, cpm double"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_coverage_equals_sql_and_loses_neither_side(spark, scale):
    source = data_dir(scale)
    rows = store_history.store_month_coverage(spark, source)
    assert_same_rows(rows, source, store_history.STORE_MONTH_COVERAGE_SQL)
    t = Tables(spark, source)
    panel = clean_panel_from(t.outlet_months).select("store_id", "month")
    assert panel.join(rows, ["store_id", "month"]).count() == panel.count()
    lines = sales.case_sales(spark, source).where("store_id is not null").count()
    assert rows.agg({"lines": "sum"}).first()[0] == lines


def test_each_status(spark):
    may, june = dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    lines = [(i, s, 1, "a", may, q) for i, (s, q) in enumerate([(1, 2.0), (1, -2.0), (2, 1.0), (3, 1.0), (4, 1.0), (None, 1.0)])]
    panel = [(2, may, june, 1, False, True, 3.0), (3, may, may, 1, None, True, 3.0), (4, may, may, 1, True, True, None),
             (5, may, may, 1, True, True, 3.0), (6, may, may, 1, True, True, 0.0)]
    got = store_history.store_month_coverage_from(spark.createDataFrame(lines, LINES), spark.createDataFrame(panel, PANEL)).collect()
    assert sorted((r.store_id, r.lines, r.cases, r.volume, r.status) for r in got) == [
        (1, 2, 0.0, None, "no_report"), (2, 1, 1.0, 3.0, "before_start"), (3, 1, 1.0, 3.0, "no_data"), (4, 1, 1.0, None, "ok"),
        (5, 0, 0.0, 3.0, "no_lines"), (6, 0, 0.0, 0.0, "ok")]


def slope(x, y):
    return float(np.polyfit(x, y, 1)[0]) if len(set(x)) > 1 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trends_equal_numpy(spark, scale):
    source = data_dir(scale)
    names = defaultdict(set)
    for r in sales.case_sales(spark, source).where("store_id is not null").collect():
        names[r.store_id, r.month].add(r.product_name.strip(" "))
    stores = defaultdict(list)
    for r in clean_panel_from(Tables(spark, source).outlet_months).where("month >= start_date").collect():
        stores[r.store_id].append((r, len(names[r.store_id, r.month])))
    got = store_history.store_assortment_trend(spark, source).collect()
    assert len(got) == sum(map(len, stores.values()))
    assert {(r.store_id, r.month): (r.products, r.volume) for r in got} == {
        (s, p.month): (n, p.cpm) for s, rows in stores.items() for p, n in rows}
    for r in got:
        rows = stores[r.store_id]
        used = [(n, p.cpm) for p, n in rows if p.has_data_ok and p.cpm is not None]
        n, volume = [u[0] for u in used], [u[1] for u in used]
        both = len(set(n)) > 1 and len(set(volume)) > 1
        want = (slope([p.month.year * 12 + p.month.month for p, _ in rows], [k for _, k in rows]), slope(n, volume),
                float(np.corrcoef(n, volume)[0, 1]) if both else None)
        assert (r.products_trend, r.volume_per_product, r.correlation) == pytest.approx(want, rel=1e-6, abs=1e-9)
        machines = {p.machines for p, _ in rows}
        assert r.stable == (len(machines) == 1 and (machines.pop() or 0) > 0 and all(p.has_data_ok and p.bundle for p, _ in rows))


def test_constant_predictors_have_no_slope(spark):
    months = [dt.date(2020, m, 1) for m in (1, 2, 3)]
    panel = [(1, months[0], months[0], 1, True, True, 5.0)] + [(2, m, months[0], 1, True, True, 0.1) for m in months]
    lines = [(1, 2, 1, "a ", months[1], 1.0), (2, 2, 2, "a", months[1], -1.0), (3, 2, 3, "A", months[2], 1.0), (4, 2, 3, "b", months[2], 1.0)]
    got = {(r.store_id, r.month.month): tuple(r)[2:] for r in store_history.store_assortment_trend_from(
        spark.createDataFrame(lines, LINES), spark.createDataFrame(panel, PANEL)).collect()}
    assert got == {(1, 1): (0, 5.0, None, None, None, True), (2, 1): (0, 0.1, 1.0, 0.0, None, True),
                   (2, 2): (1, 0.1, 1.0, 0.0, None, True), (2, 3): (2, 0.1, 1.0, 0.0, None, True)}
