"""Plans that must hold at scale: no sort of all lines, and no shuffle of lines by store."""

from __future__ import annotations

import re

from tests.conftest import data_dir
from vendlens.operators.versions import latest_version
from vendlens.plans import sales, tiers


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_lines_are_picked_without_a_sort(spark):
    plan = plan_of(sales.case_sales(spark, data_dir("sf0.01")))
    assert "HashAggregate(keys=[line_id" in plan and "Sort" not in plan


def test_lines_of_a_store_stay_where_they_are(spark):
    plan = plan_of(tiers.cohort_month_lines(spark, data_dir("sf0.01")))
    lines = plan.split("Union")[1].split("BroadcastHashJoin [store_id")
    assert len(lines) == 3 and not re.search(r"hashpartitioning\(store_id", lines[1].split("max_by")[0])


def test_versions_with_text_and_with_numbers_agree(spark):
    rows = [(1, 1, None, "a"), (1, 2, 5, None), (2, 3, None, "c"), (2, 1, 7, "d"), (3, 1, 1, "e"), (3, 1, 1, "e")]
    df = spark.createDataFrame(rows, "k int, at int, n int, t string")
    assert sorted(tuple(r) for r in latest_version(df, ["k"], "at", ["n"]).collect()) == [(1, 5), (2, None), (3, 1)]
    assert sorted(tuple(r) for r in latest_version(df, ["k"], "at").collect()) == [(1, 2, 5, None), (2, 3, None, "c"), (3, 1, 1, "e")]
