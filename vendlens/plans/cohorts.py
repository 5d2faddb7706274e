"""The store-by-month panel and the stable-store cohorts built from it.

All store tests of a cohort are computed in one window over the store's rows
before any row filter, so conditions see the same rows.  A test that is null
for any row drops the store.  The panel is hash-partitioned by store once;
the per-(store, month) de-duplication and the per-store window both reuse
that partitioning, so the whole cohort costs a single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import lit_date, month_floor
from vendlens.functions.text import contains_ci, is_yes
from vendlens.operators.versions import latest_version
from vendlens.sources.tables import Tables

PANEL_COLUMNS = ("start_date", "machines", "has_data", "program", "cpm", "reported_at")


def panel_from(outlet_months: DataFrame) -> DataFrame:
    """One current report per store and month (largest reported_at), with normalised flags."""
    rows = outlet_months.repartition("store_id").withColumn("month", month_floor("period"))
    cur = latest_version(rows, ["store_id", "month"], ["reported_at", "period"], list(PANEL_COLUMNS))
    return cur.withColumn("has_data_ok", is_yes("has_data")).withColumn("bundle", contains_ci("program", "bundle"))


def _all(cond) -> F.Column:
    """True when the condition holds on every row of the store; a null counts as failure."""
    return F.bool_and(F.coalesce(cond, F.lit(False)))


def stable_cohort_assortment_from(panel: DataFrame, first: str = "2019-01-01", last: str = "2019-12-01") -> DataFrame:
    """Months first..last on or after the store's start, of stores with constant machines,
    full reporting and bundle membership in every such month."""
    w = Window.partitionBy("store_id")
    rows = panel.where(
        (F.col("month") >= lit_date(first)) & (F.col("month") <= lit_date(last))
        & (F.col("month") >= F.col("start_date"))
    )
    flagged = rows.withColumn(
        "_keep",
        _all(F.col("has_data_ok") & F.col("bundle") & F.col("machines").isNotNull()).over(w)
        & (F.min("machines").over(w) == F.max("machines").over(w)),
    )
    return flagged.where("_keep").select("store_id", "month", "machines", "cpm")


def stable_cohort_sequences_from(panel: DataFrame, first: str = "2017-01-01", machines: int = 1) -> DataFrame:
    """Months from ``first`` on or after the store's start, of stores with one constant
    machine count equal to ``machines``, full reporting and bundle membership throughout."""
    w = Window.partitionBy("store_id")
    rows = panel.where((F.col("month") >= lit_date(first)) & (F.col("month") >= F.col("start_date")))
    flagged = rows.withColumn(
        "_keep",
        _all(F.col("has_data_ok") & F.col("bundle") & (F.col("machines") == machines)).over(w),
    )
    return flagged.where("_keep").select("store_id", "month")


def stable_cohort_tiers_from(
    panel: DataFrame,
    first: str = "2018-01-01",
    machines: int = 2,
    snapshot: str = "2020-12-01",
    threshold: float = 15.0,
) -> DataFrame:
    """Bundle months from ``first`` of stores that reported every month, kept ``machines``
    machines throughout and sold at least ``threshold`` in the snapshot month.

    Months before the account start are kept.  The store tests see all rows;
    only afterwards are non-bundle months dropped.
    """
    w = Window.partitionBy("store_id")
    rows = panel.where(F.col("month") >= lit_date(first))
    snap_ok = F.bool_or(F.when(F.col("month") == lit_date(snapshot), F.coalesce(F.col("cpm") >= threshold, F.lit(False))))
    flagged = rows.withColumn(
        "_keep",
        _all(F.col("has_data_ok") & (F.col("machines") == machines)).over(w) & F.coalesce(snap_ok.over(w), F.lit(False)),
    )
    return flagged.where(F.col("_keep") & F.coalesce(F.col("bundle"), F.lit(False))).select("store_id", "month", "cpm")


def store_volume_snapshot_from(panel: DataFrame, month: str = "2020-12-01", threshold: float = 15.0) -> DataFrame:
    """Each store's volume in one month and whether it meets the threshold (null when unknown)."""
    return panel.where(F.col("month") == lit_date(month)).select(
        "store_id", "cpm", (F.col("cpm") >= threshold).alias("qualifies")
    )


def panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return panel_from(Tables(spark, source_dir).outlet_months)


def stable_cohort_assortment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-months of 2019 for stores with constant machines, full reporting and bundle membership all year."""
    return stable_cohort_assortment_from(panel(spark, source_dir))


def stable_cohort_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store-months from 2017 of one-machine stores with constant machines, full reporting and bundle membership."""
    return stable_cohort_sequences_from(panel(spark, source_dir))


def stable_cohort_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bundle months from 2018 of stable two-machine stores that sold at least 15 in 2020-12."""
    return stable_cohort_tiers_from(panel(spark, source_dir))


def store_volume_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's volume in 2020-12 and whether it reaches 15."""
    return store_volume_snapshot_from(panel(spark, source_dir))


# DuckDB statements over the raw tables that state what the queries above return.
PANEL_CTE = """panel AS (
  SELECT store_id, month, start_date, machines, cpm,
         lower(trim(has_data)) = 'yes' AS has_data_ok, lower(program) LIKE '%bundle%' AS bundle
  FROM (
    SELECT *, CAST(date_trunc('month', period) AS DATE) AS month,
           row_number() OVER (PARTITION BY store_id, date_trunc('month', period)
                              ORDER BY reported_at DESC, period DESC) AS rn
    FROM outlet_months
  ) WHERE rn = 1
)"""

COHORT_ASSORTMENT_CTE = PANEL_CTE + """,
ca_rows AS (
  SELECT * FROM panel
  WHERE month BETWEEN DATE '2019-01-01' AND DATE '2019-12-01' AND month >= start_date
),
cohort_assortment AS (
  SELECT store_id, month, machines, cpm FROM ca_rows WHERE store_id IN (
    SELECT store_id FROM ca_rows GROUP BY store_id
    HAVING bool_and(coalesce(has_data_ok AND bundle AND machines IS NOT NULL, false))
       AND min(machines) = max(machines))
)"""

COHORT_SEQUENCES_CTE = PANEL_CTE + """,
cs_rows AS (SELECT * FROM panel WHERE month >= DATE '2017-01-01' AND month >= start_date),
cohort_sequences AS (
  SELECT store_id, month FROM cs_rows WHERE store_id IN (
    SELECT store_id FROM cs_rows GROUP BY store_id
    HAVING bool_and(coalesce(has_data_ok AND bundle AND machines = 1, false)))
)"""

COHORT_TIERS_CTE = PANEL_CTE + """,
ct_rows AS (SELECT * FROM panel WHERE month >= DATE '2018-01-01'),
cohort_tiers AS (
  SELECT store_id, month, cpm FROM ct_rows
  WHERE coalesce(bundle, false) AND store_id IN (
    SELECT store_id FROM ct_rows GROUP BY store_id
    HAVING bool_and(coalesce(has_data_ok AND machines = 2, false))
       AND coalesce(bool_or(CASE WHEN month = DATE '2020-12-01' THEN coalesce(cpm >= 15, false) END), false))
)"""

STABLE_COHORT_ASSORTMENT_SQL = "WITH " + COHORT_ASSORTMENT_CTE + " SELECT * FROM cohort_assortment"
STABLE_COHORT_SEQUENCES_SQL = "WITH " + COHORT_SEQUENCES_CTE + " SELECT * FROM cohort_sequences"
STABLE_COHORT_TIERS_SQL = "WITH " + COHORT_TIERS_CTE + " SELECT * FROM cohort_tiers"
STORE_VOLUME_SNAPSHOT_SQL = (
    "WITH " + PANEL_CTE + " SELECT store_id, cpm, cpm >= 15 AS qualifies FROM panel WHERE month = DATE '2020-12-01'"
)
