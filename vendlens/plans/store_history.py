"""Every store's months: do sale lines and panel reports match, and how does the assortment develop?

Both sides are reduced to one row per store and month before they meet, so a store
with a large share of all lines reaches the joins as a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import months_since
from vendlens.operators.panel import two_way_effect
from vendlens.plans import cohorts, sales
from vendlens.sources.store_months import clean_panel_from
from vendlens.sources.tables import Tables


def store_month_coverage_from(case_lines: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per store and month with case lines or a panel report, and what the analyses would lose of it.

    status is the first that fits: 'no_report' (lines but no report), 'before_start' (lines before the account's start),
    'no_data' (lines in a month reported without data), 'no_lines' (reported volume without lines), else 'ok'.
    """
    sold = case_lines.where(F.col("store_id").isNotNull()).groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("cases"))
    reported = panel.where(F.col("store_id").isNotNull()).select(
        "store_id", "month", "start_date", "has_data_ok", "cpm", F.lit(True).alias("reported"))
    has_lines = F.col("lines").isNotNull()
    status = (F.when(has_lines & F.col("reported").isNull(), "no_report")
              .when(has_lines & (F.col("month") < F.col("start_date")), "before_start")
              .when(has_lines & ~F.coalesce("has_data_ok", F.lit(False)), "no_data")
              .when(~has_lines & (F.col("cpm") > 0), "no_lines").otherwise("ok"))
    return sold.join(reported, ["store_id", "month"], "full").select(
        "store_id", "month", F.coalesce("lines", F.lit(0)).alias("lines"), F.coalesce("cases", F.lit(0.0)).alias("cases"),
        F.col("cpm").alias("volume"), status.alias("status"))


def store_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store-month's sale lines matched to its panel report, with what is lost of either."""
    return store_month_coverage_from(sales.case_sales(spark, source_dir), clean_panel_from(Tables(spark, source_dir).outlet_months))


def _varies(value: Column, store: Window) -> Column:
    return F.min(value).over(store) < F.max(value).over(store)


def monthly_assortment(case_lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Reported months since each account's start with the number of products bought, and whether the store is ``stable``.

    A stable store has reported every month in the bundle program with the same number of machines.
    """
    bought = case_lines.where(F.col("store_id").isNotNull()).groupBy("store_id", "month").agg(
        F.count_distinct(F.trim("product_name")).alias("products"))
    rows = panel.where(F.col("month") >= F.col("start_date")).join(bought, ["store_id", "month"], "left").withColumn(
        "products", F.coalesce("products", F.lit(0)))
    store = Window.partitionBy("store_id")
    constant = F.min("machines").over(store) == F.max("machines").over(store)
    steady = F.coalesce(F.col("has_data_ok") & F.col("bundle") & (F.col("machines") > 0), F.lit(False))
    return rows.withColumn("stable", F.bool_and(steady).over(store) & F.coalesce(constant, F.lit(False)))


def store_assortment_trend_from(case_lines: DataFrame, panel: DataFrame) -> DataFrame:
    """One row per store and reported month since the account's start: products bought, volume, and the store's regressions.

    The regressions are aggregates over the store's rows, which lie together after one shuffle.  A slope is null when its
    predictor doesn't vary, the correlation when either side doesn't.
    """
    rows = monthly_assortment(case_lines, panel)
    store = Window.partitionBy("store_id")
    at = months_since("month", "2000-01-01").cast("double")
    usable = F.col("has_data_ok") & F.col("cpm").isNotNull()
    products, volume = F.when(usable, F.col("products").cast("double")), F.when(usable, F.col("cpm"))
    # corr() itself fails on a store with a single usable month.
    joint = F.covar_pop(products, volume).over(store)
    spread = F.stddev_pop(products).over(store) * F.stddev_pop(volume).over(store)
    return rows.select(
        "store_id", "month", "products", F.col("cpm").alias("volume"),
        F.when(_varies(at, store), F.regr_slope(F.col("products").cast("double"), at).over(store)).alias("products_trend"),
        F.when(_varies(products, store), F.regr_slope(volume, products).over(store)).alias("volume_per_product"),
        F.when(_varies(products, store) & _varies(volume, store), F.try_divide(joint, spread)).alias("correlation"),
        "stable")


def store_assortment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many products each store buys month by month, how that number develops, and how it goes with volume."""
    return store_assortment_trend_from(sales.case_sales(spark, source_dir), clean_panel_from(Tables(spark, source_dir).outlet_months))


def assortment_effect_from(case_lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Volume per product bought, within stable stores of one and of two machines, with an effect of every month."""
    rows = monthly_assortment(case_lines, panel).where(
        F.col("stable") & F.col("cpm").isNotNull() & F.col("machines").isin(1, 2))
    return two_way_effect(rows, "cpm", "products", unit="store_id", period="month", by="machines").withColumnRenamed("units", "stores")


def assortment_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Does a store sell more in months when it buys more products, apart from lasting differences and the season?"""
    return assortment_effect_from(sales.case_sales(spark, source_dir), clean_panel_from(Tables(spark, source_dir).outlet_months))


# DuckDB statements over the raw tables that state what the queries above return.
STORE_MONTH_COVERAGE_SQL = "WITH " + sales.CASE_SALES_CTE + ",\n" + cohorts.PANEL_CTE + """,
sold AS (
  SELECT store_id, month, count(*) AS lines, sum(quantity) AS cases FROM case_sales
  WHERE store_id IS NOT NULL GROUP BY store_id, month
)
SELECT coalesce(s.store_id, p.store_id) AS store_id, coalesce(s.month, p.month) AS month,
       coalesce(lines, 0) AS lines, coalesce(cases, 0) AS cases, cpm AS volume,
       CASE WHEN lines > 0 AND p.store_id IS NULL THEN 'no_report'
            WHEN lines > 0 AND p.month < start_date THEN 'before_start'
            WHEN lines > 0 AND has_data_ok IS NOT TRUE THEN 'no_data'
            WHEN lines IS NULL AND cpm > 0 THEN 'no_lines' ELSE 'ok' END AS status
FROM sold s FULL JOIN panel p ON s.store_id = p.store_id AND s.month = p.month"""
