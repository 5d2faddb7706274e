"""Product tiers seen store by store: tests that cancel lasting store differences, and products a store could swap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import lit_date
from vendlens.functions.distributions import f_upper
from vendlens.operators.totals import with_totals
from vendlens.plans import cohorts, sales, tiers
from vendlens.runtime import cut_lineage
from vendlens.sources.tables import Tables

#: Part of the total sum of squares below which a residual is rounding, not spread.
ROUNDING = 1e-12


def grouped_products(products: DataFrame) -> DataFrame:
    """Each test's products and the group each is in: all products, the products of a tier, or pooled ones and the rest."""
    spark = products.sparkSession
    own = F.col("product_id").cast("string")
    return (products.select(F.lit("all").alias("test"), "product_id", own.alias("group"))
            .unionByName(tiers.tier_table(spark).select(F.col("tier").alias("test"), "product_id", own.alias("group"))
                         .join(products, "product_id", "left_semi"))
            .unionByName(tiers.comparison_table(spark).select(
                F.col("comparison").cast("string").alias("test"), "product_id", F.col("side").alias("group"))
                .join(products, "product_id", "left_semi")))


def _spread(n, found, mean, ssd):
    """Squared deviations of ``n`` values of which all but ``found`` are zero, from the mean and deviations of those."""
    return F.coalesce(ssd + found * (n - found) / n * mean * mean, F.lit(0.0))


def tier_tests_by_store_from(stores: DataFrame, cells: DataFrame, groups: DataFrame) -> DataFrame:
    """Analysis of variance of ``cells`` (store_id, product_id, cases) by product group, with stores as blocks.

    Every store of ``stores`` has a cell for every product of a test; those without sales are zero.  They enter the sums
    by their number alone, so the full table of stores and products is never built.
    """
    size = stores.agg(F.count(F.lit(1)).alias("stores"))
    sold = cut_lineage(groups.join(cells.where("cases <> 0"), "product_id"))
    per_group = with_totals(groups.groupBy("test", "group").agg(F.count(F.lit(1)).alias("members")).join(
        sold.groupBy("test", "group").agg(F.sum("cases").alias("total")), ["test", "group"], "left"), size)
    wide = Window.partitionBy("test")
    count = F.col("members") * F.col("stores")
    grand = F.sum(F.coalesce("total", F.lit(0.0))).over(wide) / F.sum(count).over(wide)
    by_group = per_group.where("stores > 1").withColumn(
        "part", count * (F.coalesce("total", F.lit(0.0)) / count - grand) ** 2).groupBy("test").agg(
        F.first("stores").alias("stores"), F.sum("members").alias("products"), F.count(F.lit(1)).alias("groups"),
        F.sum("part").alias("ss_group"))
    by_store = sold.groupBy("test", "store_id").agg(F.sum("cases").alias("total")).groupBy("test").agg(
        F.count(F.lit(1)).alias("sn"), F.avg("total").alias("sm"), (F.var_pop("total") * F.count(F.lit(1))).alias("ss"))
    by_cell = sold.groupBy("test").agg(
        F.count(F.lit(1)).alias("cn"), F.avg("cases").alias("cm"), (F.var_pop("cases") * F.count(F.lit(1))).alias("cs"))
    s, p, k = F.col("stores"), F.col("products"), F.col("groups")
    sums = by_group.where("groups > 1").join(by_store, "test", "left").join(by_cell, "test", "left").select(
        "test", "stores", "products", (k - 1).alias("df_group"), (s * p - s - k + 1).alias("df_residual"), "ss_group",
        (_spread(s, F.col("sn"), F.col("sm"), F.col("ss")) / p).alias("ss_store"),
        _spread(s * p, F.col("cn"), F.col("cm"), F.col("cs")).alias("total"))
    left = F.col("total") - F.col("ss_group") - F.col("ss_store")
    f = F.when(F.col("ss_residual") > 0, F.try_divide(
        F.col("ss_group") / F.col("df_group"), F.try_divide("ss_residual", "df_residual")))
    return sums.withColumn("ss_residual", F.when(left > ROUNDING * F.col("total"), left).otherwise(0.0)).withColumn("f", f).select(
        "test", "stores", "products", "df_group", "df_residual", "ss_group", "ss_store", "ss_residual", "f",
        f_upper(F.col("f"), F.col("df_group").cast("double"), F.col("df_residual").cast("double")).alias("p_value"))


def tier_tests_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product tier tests within stores, so that location and other lasting store differences cancel out."""
    t = Tables(spark, source_dir)
    cohort = cut_lineage(cohorts.stable_cohort_tiers_from(cohorts.panel_from(t.outlet_months)))
    per_month = sales.lines_per_store_month_product(
        sales.case_sales(spark, source_dir), tiers.FIRST_MONTH, tiers.EXCLUDED_PRODUCTS).where("product_id is not null")
    cells = cut_lineage(per_month.join(cohort, ["store_id", "month"], "left_semi").groupBy("store_id", "product_id").agg(
        F.sum("cases").alias("cases")))
    return tier_tests_by_store_from(cohort.select("store_id").distinct(), cells, grouped_products(cells.select("product_id").distinct()))


def store_product_swaps_from(stores: DataFrame, case_lines: DataFrame, ranked: DataFrame, year: int = 2020) -> DataFrame:
    """Per store, the products of better tiers than its weakest one that it doesn't stock and can still buy.

    ``ranked`` holds product_id, product_name, discontinued_on, tier and mean_cases.  A store stocks what it bought more
    of than it returned in ``year``.  Stores meet products by the tier to replace, not each with each.
    """
    stocked = case_lines.where(F.col("month").between(lit_date(f"{year}-01-01"), lit_date(f"{year}-12-01"))).groupBy(
        "store_id", "product_id").agg(F.sum("quantity").alias("cases")).where("cases > 0").join(stores, "store_id", "left_semi")
    weakest = F.min_by(F.struct("product_id", "tier"), F.struct("mean_cases", -F.col("product_id")))
    held = stocked.join(ranked, "product_id").groupBy("store_id").agg(
        F.collect_set("product_id").alias("held"), weakest.alias("weakest")).select(
        "store_id", "held", F.col("weakest.product_id").alias("replaces"), F.col("weakest.tier").alias("replaces_tier"))
    lowest = ranked.agg(F.max("tier").alias("lowest"))
    better = with_totals(ranked.where("discontinued_on is null"), lowest).where("tier < lowest").select(
        "product_id", F.trim("product_name").alias("product_name"), "tier", "mean_cases",
        F.explode(F.sequence(F.col("tier") + 1, "lowest")).alias("replaces_tier"))
    best_first = Window.partitionBy("store_id").orderBy(F.desc("mean_cases"), "product_id")
    return held.join(better, "replaces_tier").where(~F.array_contains("held", F.col("product_id"))).select(
        "store_id", F.row_number().over(best_first).cast("bigint").alias("rank"), "product_id", "product_name", "tier",
        "mean_cases", "replaces", "replaces_tier")


def store_product_swaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which better-selling products each stable store doesn't stock, and which weak one they could replace."""
    t = Tables(spark, source_dir)
    ranked = cut_lineage(tiers.derived_product_tiers(spark, source_dir).select("product_id", "tier", "mean_cases").join(
        t.flavors.select("product_id", "product_name", "discontinued_on"), "product_id"))
    stores = cohorts.stable_cohort_tiers(spark, source_dir).select("store_id").distinct()
    return store_product_swaps_from(stores, sales.case_sales(spark, source_dir), ranked)


# DuckDB statement over the raw tables: sums of squares over every store and product, zeros included.
TIER_TESTS_BY_STORE_SQL = "WITH " + tiers.COHORT_MONTH_LINES_CTE + """,
members AS (
  SELECT DISTINCT 'all' AS test, product_id, CAST(product_id AS VARCHAR) AS grp FROM monthly_cases
  UNION ALL SELECT test, product_id, grp FROM (VALUES """ + ", ".join(
    [f"('{tier}', {p}, '{p}')" for tier, members in tiers.TIERS.items() for p in members]
    + [f"('{c}', {p}, '{'pooled' if p in pooled else 'rest'}')" for c, members, pooled in tiers.COMPARISONS for p in members]
) + """) t(test, product_id, grp) WHERE product_id IN (SELECT product_id FROM monthly_cases)
),
sold AS (SELECT store_id, product_id, sum(quantity) AS cases FROM cohort_month_lines GROUP BY ALL),
cells AS (
  SELECT m.*, s.store_id, coalesce(cases, 0) AS cases
  FROM members m CROSS JOIN (SELECT DISTINCT store_id FROM cohort_tiers) s LEFT JOIN sold USING (store_id, product_id)
),
means AS (
  SELECT test, cases, store_id, product_id, grp, avg(cases) OVER (PARTITION BY test) AS m,
         avg(cases) OVER (PARTITION BY test, grp) AS mg, avg(cases) OVER (PARTITION BY test, store_id) AS ms FROM cells
),
sums AS (
  SELECT test, count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS products, count(DISTINCT grp) - 1 AS df_group,
         count(*) - stores - df_group AS df_residual, sum((mg - m) ** 2) AS ss_group, sum((ms - m) ** 2) AS ss_store,
         sum((cases - m) ** 2) - ss_group - ss_store AS ss_residual
  FROM means GROUP BY test
)
SELECT *, CASE WHEN ss_residual > 0 THEN (ss_group / df_group) / (ss_residual / df_residual) END AS f
FROM sums WHERE df_group > 0 AND stores > 1"""
