"""The clean store-by-month panel, written by month; a rerun rewrites only months that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.functions.dates import month_floor
from vendlens.functions.text import contains_ci, is_yes
from vendlens.operators.versions import latest_version
from vendlens.runtime import cut_lineage
from vendlens.sources.sale_lines import read_or_none

PANEL_COLUMNS = ["store_id", "month", "start_date", "machines", "has_data_ok", "bundle", "cpm", "reported_at"]
PANEL_SCHEMA = ("store_id bigint, month date, start_date date, machines bigint, has_data_ok boolean, bundle boolean, "
                "cpm double, reported_at timestamp_ntz")
#: A stored row that isn't the mark of a month that has left the panel.
IS_REPORT = "store_id is not null or reported_at is not null or machines is not null or start_date is not null"


def clean_panel_from(outlet_months: DataFrame) -> DataFrame:
    """One current report per store and month (largest reported_at) with normalised flags."""
    rows = outlet_months.withColumn("month", month_floor("period"))
    cur = latest_version(
        rows, ["store_id", "month"], ["reported_at", "period"],
        ["start_date", "machines", "has_data", "program", "cpm", "reported_at"],
    )
    return cur.select(
        "store_id", "month", "start_date", "machines", is_yes("has_data").alias("has_data_ok"),
        contains_ci("program", "bundle").alias("bundle"), "cpm", "reported_at",
    )


def month_fingerprints(panel: DataFrame) -> DataFrame:
    """Per month, a row count and an order-independent digest of the rows."""
    digest = F.xxhash64(*PANEL_COLUMNS)
    return panel.groupBy("month").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(digest.cast("decimal(38,0)")).alias("_digest")
    )


def write_panel(spark: SparkSession, panel: DataFrame, path: str) -> list:
    """Write the months whose content differs from the stored panel; return those months.

    A month that has left the panel gets one row without values in place of its
    rows, which ``read_panel`` leaves out.
    """
    panel = cut_lineage(panel.select(*PANEL_COLUMNS))
    stored = read_or_none(spark, path)
    if stored is not None:
        gone = stored.where(IS_REPORT).select("month").distinct().join(
            panel.select("month").distinct(), "month", "left_anti")
        panel = cut_lineage(panel.unionByName(gone, allowMissingColumns=True))
    if stored is None:
        changed = panel.select("month").distinct()
    else:
        new_fp = month_fingerprints(panel)
        old_fp = month_fingerprints(stored.select(*PANEL_COLUMNS))
        changed = new_fp.join(old_fp, "month", "left_anti").unionByName(
            new_fp.alias("n").join(old_fp.alias("o"), "month").where(
                (F.col("n._rows") != F.col("o._rows")) | (F.col("n._digest") != F.col("o._digest"))
            ).select("month", "n._rows", "n._digest")
        ).select("month")
    months = [r[0] for r in changed.collect()]
    if months:
        (panel.where(F.col("month").isin(months)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))
    return months


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The panel that ``write_panel`` has stored; without rows if there is nothing yet."""
    stored = read_or_none(spark, path)
    if stored is None:
        return spark.createDataFrame([], PANEL_SCHEMA)
    return stored.where(IS_REPORT).select(*PANEL_COLUMNS)
