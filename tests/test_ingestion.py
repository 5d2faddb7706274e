"""Ingestion: schema checks, version collapse, merges in any order, streaming restarts, basket files."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vendlens.runtime import workspace
from vendlens.sources import sale_lines, store_months
from vendlens.sources.tables import SchemaMismatch, check_schema, read_table
from vendlens.streaming import sale_lines as streaming


def test_schema_check_rejects_missing_and_retyped_columns(spark):
    lines = read_table(spark, data_dir("sf0.001"), "flavor_lines")
    with pytest.raises(SchemaMismatch):
        check_schema(lines.drop("quantity"), "flavor_lines")
    with pytest.raises(SchemaMismatch):
        check_schema(lines.withColumn("quantity", F.col("quantity").cast("string")), "flavor_lines")


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_in_any_batch_order_and_twice(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "flavor_lines")
    expected = _sorted(sale_lines.current_versions(lines).select(*sale_lines.LINE_COLUMNS))
    one = sale_lines.upsert(spark, lines, os.path.join(scratch_dir, "a"), buckets=4, days_per_merge=200)
    assert _sorted(one) == expected
    again = sale_lines.upsert(spark, lines, os.path.join(scratch_dir, "a"), buckets=4, days_per_merge=200)
    assert _sorted(again) == expected
    # Merge later batches first, then everything: the latest version still wins.
    target = os.path.join(scratch_dir, "b")
    late = lines.where(F.col("loaded_at") >= F.lit(dt.datetime(2020, 1, 1)))
    sale_lines.merge_lines(spark, late, f"{target}/lines", 4)
    sale_lines.merge_lines(spark, lines, f"{target}/lines", 4)
    sale_lines.merge_lines(spark, late, f"{target}/lines", 4)
    assert _sorted(spark.read.parquet(f"{target}/lines").select(*sale_lines.LINE_COLUMNS)) == expected


def test_ingest_splits_every_line_once(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "flavor_lines")
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    sale_lines.ingest(lines, clean, quarantine)
    sale_lines.ingest(lines.union(lines), clean, quarantine)
    ids_clean = [r[0] for r in sale_lines.read_clean(spark, clean).select("line_id").collect()]
    ids_bad = [r[0] for r in sale_lines.read_quarantine(spark, quarantine).select("line_id").collect()]
    assert len(ids_clean) == len(set(ids_clean)) and not set(ids_clean) & set(ids_bad)
    assert set(ids_clean) | set(ids_bad) == {r[0] for r in lines.select("line_id").distinct().collect()}


def _line(line_id, sale_date, loaded_at, store_id=1):
    return (line_id, "INV-1", store_id, 7, sale_date, 2.0, 9.5, "web", loaded_at)


def _lines(spark, rows):
    return spark.createDataFrame(rows, read_table(spark, data_dir("odd"), "flavor_lines").schema)


def test_corrected_line_leaves_its_old_month(spark, scratch_dir):
    clean, quarantine = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    before = [_line(1, dt.date(2020, 2, 3), dt.datetime(2020, 3, 1)), _line(2, dt.date(2020, 5, 3), dt.datetime(2020, 6, 1))]
    after = [*before, _line(1, dt.date(2020, 1, 3), dt.datetime(2020, 4, 1)),
             _line(2, dt.date(2020, 5, 3), dt.datetime(2020, 7, 1), store_id=None)]
    sale_lines.ingest(_lines(spark, before), clean, quarantine)
    assert sale_lines.read_quarantine(spark, quarantine).count() == 0
    sale_lines.ingest(_lines(spark, after), clean, quarantine)
    assert [(r.line_id, r.month) for r in sale_lines.read_clean(spark, clean).collect()] == [(1, dt.date(2020, 1, 1))]
    assert [r.line_id for r in sale_lines.read_quarantine(spark, quarantine).collect()] == [2]


def test_lines_that_arrive_later_for_a_merged_day(spark, scratch_dir):
    rows = [_line(i, dt.date(2020, 2, 3), dt.datetime(2020, 3, 1, i)) for i in range(3)]
    sale_lines.upsert(spark, _lines(spark, rows[:2]), scratch_dir, buckets=2)
    assert sorted(r.line_id for r in sale_lines.upsert(spark, _lines(spark, rows), scratch_dir, buckets=2).collect()) == [0, 1, 2]


def test_month_that_left_the_source_leaves_the_panel(spark, scratch_dir):
    panel = store_months.clean_panel_from(read_table(spark, data_dir("odd"), "outlet_months"))
    kept = panel.where(F.col("month") != F.lit(dt.date(2019, 5, 1)))
    assert kept.count() < panel.count()
    store_months.write_panel(spark, panel, os.path.join(scratch_dir, "panel"))
    assert _sorted(store_months.read_panel(spark, os.path.join(scratch_dir, "panel"))) == _sorted(panel.select(*store_months.PANEL_COLUMNS))
    for _ in range(2):
        store_months.write_panel(spark, kept, os.path.join(scratch_dir, "panel"))
        assert store_months.read_panel(spark, os.path.join(scratch_dir, "panel")).count() == kept.count()


def test_stream_restart_neither_loses_nor_repeats(spark, scratch_dir):
    lines = read_table(spark, data_dir("odd"), "flavor_lines")
    src = os.path.join(scratch_dir, "incoming")
    # Split the table into files by load year, so the stream sees several batches in load order.
    years = sorted(r[0] for r in lines.select(F.year("loaded_at")).distinct().collect())
    sink = streaming.LineSink(os.path.join(scratch_dir, "out"), buckets=4)
    ck = os.path.join(scratch_dir, "checkpoint")
    half = len(years) // 2
    for i, y in enumerate(years):
        lines.where(F.year("loaded_at") == y).write.parquet(os.path.join(src, f"part-{i:03d}"))
        if i == half:
            streaming.run_until_caught_up(streaming.line_stream(spark, src + "/*"), sink, ck)
    streaming.run_until_caught_up(streaming.line_stream(spark, src + "/*"), sink, ck)
    streaming.run_until_caught_up(streaming.line_stream(spark, src + "/*"), sink, ck)
    current = sale_lines.current_versions(lines)
    assert _sorted(sink.read_clean(spark)) == _sorted(sale_lines.clean_rows(current))
    assert _sorted(sink.read_quarantine(spark)) == _sorted(sale_lines.quarantine_rows(current))
    totals = {(r.product_id, r.month): (r.cases, r.lines) for r in sink.read_monthly_totals(spark).collect()}
    state = current.withColumn("bucket", F.lit(0))
    expected = {(r.product_id, r.month): (r.cases, r.lines)
                for r in streaming.monthly_totals_rows(state).collect()}
    assert totals.keys() == expected.keys()
    for k, (cases, n) in expected.items():
        assert totals[k][1] == n and totals[k][0] == pytest.approx(cases)


def _batches(spark, source_dir, job):
    """Number of micro-batches that the stream of ``job`` has committed."""
    commits = os.path.join(workspace(spark, source_dir, job).removeprefix("file:"), "_checkpoint", "commits")
    return len([name for name in os.listdir(commits) if name.isdigit()])


def _write_lines(spark, rows, source_dir):
    _lines(spark, rows).coalesce(1).write.mode("append").parquet(os.path.join(source_dir, "flavor_lines.parquet"))


def test_monthly_cases_merge_a_backlog_of_files_in_one_batch(spark, scratch_dir):
    for i in range(3):
        _write_lines(spark, [_line(i, dt.date(2020, 2, 3), dt.datetime(2020, 3, 1))], scratch_dir)
    found = streaming.stream_monthly_product_cases(spark, scratch_dir)
    assert _sorted(found) == [(7, dt.date(2020, 2, 1), 6.0, 3)]
    assert _batches(spark, scratch_dir, "stream_monthly_product_cases") == 1
    # A correction moves line 0 to another month; the rest stays.
    _write_lines(spark, [_line(0, dt.date(2020, 1, 3), dt.datetime(2020, 4, 1))], scratch_dir)
    found = streaming.stream_monthly_product_cases(spark, scratch_dir)
    assert _sorted(found) == [(7, dt.date(2020, 1, 1), 2.0, 1), (7, dt.date(2020, 2, 1), 4.0, 2)]
    assert _batches(spark, scratch_dir, "stream_monthly_product_cases") == 2


def test_streamed_lines_merge_a_backlog_of_files_in_one_batch(spark, scratch_dir):
    for i in range(3):
        _write_lines(spark, [_line(i, dt.date(2020, 2, 3), dt.datetime(2020, 3, 1))], scratch_dir)
    found = streaming.stream_sale_lines(spark, scratch_dir)
    assert sorted(r.line_id for r in found.collect()) == [0, 1, 2]
    assert _batches(spark, scratch_dir, "stream_sale_lines") == 1
    # A correction without a store takes line 0 out of the clean table.
    _write_lines(spark, [_line(0, dt.date(2020, 2, 3), dt.datetime(2020, 4, 1), store_id=None)], scratch_dir)
    found = streaming.stream_sale_lines(spark, scratch_dir)
    assert sorted(r.line_id for r in found.collect()) == [1, 2]
    assert _batches(spark, scratch_dir, "stream_sale_lines") == 2


def test_panel_rerun_rewrites_changed_months_only(spark, scratch_dir):
    om = read_table(spark, data_dir("odd"), "outlet_months")
    path = os.path.join(scratch_dir, "panel")
    first = store_months.write_panel(spark, store_months.clean_panel_from(om), path)
    assert first
    assert store_months.write_panel(spark, store_months.clean_panel_from(om), path) == []
    restated = om.withColumn("cpm", F.when(F.col("period") == F.lit(dt.date(2019, 5, 1)), F.col("cpm") + 1).otherwise(F.col("cpm")))
    changed = store_months.write_panel(spark, store_months.clean_panel_from(restated), path)
    assert changed == [dt.date(2019, 5, 1)]
