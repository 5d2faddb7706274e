"""Product tiers: do stable two-machine stores sell different monthly cases of each product?

Monthly cases per product come from the tier cohort (stable two-machine
stores that reached a volume threshold in a snapshot month).  The overall
one-way analysis of variance is followed by tests within hand-picked tiers
and between neighbouring tiers, effects, residual diagnostics and
per-product summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.functions.distributions import f_upper
from vendlens.operators import anova, describe
from vendlens.plans import cohorts, sales
from vendlens.runtime import cut_lineage
from vendlens.sources.tables import Tables
from vendlens.operators.totals import with_totals

FIRST_MONTH = "2018-01-01"

# Products left out of the tier tests (not flavors, or sold too briefly).
EXCLUDED_PRODUCTS = (10, 45, 46, 287, 7, 340)

# Hand-picked tiers of products that sell at about the same level.
TIERS = {"A": (14, 1), "B": (13, 138, 11), "C": (6, 339), "D": (139, 9, 12)}

# Store-months that may be sent to all tasks (about 32 bytes each there).
BROADCAST_STORE_MONTHS = 2_000_000

# Neighbouring-tier comparisons: (comparison, product set, pooled products).
COMPARISONS = (
    (1, (14, 11, 1, 13, 138), (1, 14)),
    (2, (339, 6, 11, 13, 138), (339, 6)),
    (3, (6, 339, 9, 139, 12), (6, 339)),
)


def cohort_month_lines_from(cohort: DataFrame, case_lines: DataFrame, since: str = FIRST_MONTH) -> DataFrame:
    """Each cohort store-month with its case lines; months without lines keep one null row.

    Lines meet the cohort in an inner join, to which it is broadcast while its counted size allows, so that lines of a
    store with many of them stay where they are.  Months without lines are added afterwards.
    """
    cohort = cut_lineage(cohort.select("store_id", "month"))
    lines = case_lines.where(F.col("month") >= F.lit(since).cast("date")).select(
        "store_id", "month", "line_id", "product_id", "quantity"
    )
    small = F.broadcast(cohort) if cohort.count() <= BROADCAST_STORE_MONTHS else cohort
    matched = lines.join(small, ["store_id", "month"])
    empty = cohort.join(matched.select("store_id", "month").distinct(), ["store_id", "month"], "left_anti")
    return matched.unionByName(empty, allowMissingColumns=True)


def monthly_product_cases_from(cohort: DataFrame, case_lines: DataFrame) -> DataFrame:
    """Cases per product and month sold by cohort stores; unsold months are absent, not zero.

    Same result as grouping the expanded cohort lines, but the lines are first
    reduced to (store, month, product) totals, so the join sees a bounded
    number of rows per store however skewed the raw lines are.
    """
    per_store = sales.lines_per_store_month_product(case_lines, FIRST_MONTH, EXCLUDED_PRODUCTS)
    per_store = per_store.where(F.col("product_id").isNotNull())
    joined = per_store.join(cohort.select("store_id", "month"), ["store_id", "month"], "left_semi")
    return joined.groupBy("product_id", "month").agg(F.sum("cases").alias("cases"))


def _inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, source_dir)
    cohort = cohorts.stable_cohort_tiers_from(cohorts.panel_from(t.outlet_months))
    lines = sales.case_sales_from(sales.current_lines(t.flavor_lines), t.flavors)
    return cohort, lines


def cohort_month_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier-cohort store-months expanded to their case sale lines, months without sales kept."""
    return cohort_month_lines_from(*_inputs(spark, source_dir))


def monthly_product_cases_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cases sold per product and month by tier-cohort stores."""
    return monthly_product_cases_from(*_inputs(spark, source_dir))


def tier_anova_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do monthly cases differ by product among stable two-machine stores?"""
    return anova.one_way_anova(monthly_product_cases_tiers(spark, source_dir), "cases", "product_id")


def tier_anova_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum-to-zero effect of each product in the overall test."""
    return anova.anova_effects(monthly_product_cases_tiers(spark, source_dir), "cases", "product_id")


def tier_anova_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted value, residual and standardized residual of every product-month."""
    res = anova.anova_residuals(monthly_product_cases_tiers(spark, source_dir), "cases", "product_id")
    return res.select("product_id", "month", "cases", "fitted", "residual", "standardized")


def tier_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(tier, p) for tier, ps in TIERS.items() for p in ps], "tier string, product_id bigint"
    )


def within_tier_anova(spark: SparkSession, source_dir: str) -> DataFrame:
    """Analysis of variance among the products of each tier, all tiers in one pass."""
    rows = monthly_product_cases_tiers(spark, source_dir).join(tier_table(spark), "product_id")
    return anova.one_way_anova(rows, "cases", "product_id", by=["tier"])


def comparison_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [(c, p, "pooled" if p in pooled else "rest") for c, members, pooled in COMPARISONS for p in members],
        "comparison int, product_id bigint, side string",
    )


def between_tier_anova(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two pooled products against the rest of a product set, for each neighbouring-tier comparison."""
    rows = monthly_product_cases_tiers(spark, source_dir).join(comparison_table(spark), "product_id")
    groups = anova.group_moments(rows, "cases", ["comparison", "side"])
    table = anova.anova_table(groups, ["comparison"])
    means = groups.groupBy("comparison").agg(
        F.max(F.when(F.col("side") == "pooled", F.col("mean"))).alias("mean_pooled"),
        F.max(F.when(F.col("side") == "rest", F.col("mean"))).alias("mean_rest"),
    )
    return table.join(means, "comparison").select(
        "comparison", "n", "df_between", "df_within", "ss_between", "ss_within", "f", "p_value",
        "mean_pooled", "mean_rest",
    )


def one_vs_rest_anova(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product against all other products together.

    The rest group's statistics follow from the product's and the overall
    ones (the between sum of squares of two groups is n1 n2 / n times the
    squared mean difference), so rows are not copied once per product.
    """
    rows = monthly_product_cases_tiers(spark, source_dir)
    per = anova.group_moments(rows, "cases", ["product_id"]).where(F.col("n") > 0)
    tot = anova.group_moments(rows.withColumn("_all", F.lit(0)), "cases", ["_all"]).select(
        F.col("n").alias("_n"), F.col("mean").alias("_mean"), F.col("ssd").alias("_sst")
    )
    n1, m1, n = F.col("n"), F.col("mean"), F.col("_n")
    n2 = n - n1
    m2 = F.try_divide(n * F.col("_mean") - n1 * m1, n2.cast("double"))
    ssb = n1 * n2 / n * (m1 - m2) ** 2
    ssw = F.col("_sst") - ssb
    ok = (n2 > 0) & (n > 2) & (ssw > 0)
    f = F.when(ok, ssb / (ssw / (n - 2)))
    return with_totals(per, tot).select(
        "product_id", n1.cast("bigint").alias("n_this"), m1.alias("mean_this"), m2.alias("mean_rest"),
        f.alias("f"), f_upper(f, 1.0, (n - 2).cast("double")).alias("p_value"),
    )


def derived_product_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales tiers found from the data: each product is tested against the best-selling one of the tier above it."""
    groups = anova.group_moments(monthly_product_cases_tiers(spark, source_dir), "cases", ["product_id"])
    return anova.leader_tiers(groups, "product_id").select(
        "product_id", "tier", "leader", F.col("n").alias("months"), F.col("mean").alias("mean_cases"), "p_value")


def tier_group_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product summary of monthly cases."""
    return describe.group_statistics(monthly_product_cases_tiers(spark, source_dir), "cases", "product_id")


def tier_residual_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of overall residuals in about thirty equal bins with round edges."""
    return describe.count_histogram(cut_lineage(tier_anova_residuals(spark, source_dir)), "residual", bins=30)


def tier_residual_qq(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normal quantile plot data for the overall residuals."""
    qq = describe.normal_qq(cut_lineage(tier_anova_residuals(spark, source_dir)), "residual", ["product_id", "month"])
    return qq.select("rank", "product_id", "month", "residual", "theoretical", "fitted_line", "lower_band", "upper_band")


# DuckDB statements over the raw tables that state what the queries above return.
COHORT_MONTH_LINES_CTE = sales.CASE_SALES_CTE + ",\n" + cohorts.COHORT_TIERS_CTE + """,
cohort_month_lines AS (
  SELECT c.store_id, c.month, s.line_id, s.product_id, s.quantity
  FROM cohort_tiers c
  LEFT JOIN (SELECT * FROM case_sales WHERE month >= DATE '2018-01-01') s
    ON c.store_id = s.store_id AND c.month = s.month
),
monthly_cases AS (
  SELECT product_id, month, sum(quantity) AS cases FROM cohort_month_lines
  WHERE product_id IS NULL OR product_id NOT IN (10, 45, 46, 287, 7, 340)
  GROUP BY product_id, month HAVING product_id IS NOT NULL
),
groups AS (
  SELECT product_id, count(cases) AS n, avg(cases) AS mean FROM monthly_cases GROUP BY product_id
)"""

COHORT_MONTH_LINES_SQL = "WITH " + COHORT_MONTH_LINES_CTE + " SELECT * FROM cohort_month_lines"

MONTHLY_PRODUCT_CASES_TIERS_SQL = "WITH " + COHORT_MONTH_LINES_CTE + " SELECT * FROM monthly_cases"

TIER_ANOVA_EFFECTS_SQL = "WITH " + COHORT_MONTH_LINES_CTE + """
SELECT product_id, n, mean, mean - (SELECT avg(mean) FROM groups) AS effect, (SELECT avg(mean) FROM groups) AS grand
FROM groups"""

TIER_ANOVA_RESIDUALS_SQL = "WITH " + COHORT_MONTH_LINES_CTE + """,
msw AS (
  SELECT sum((m.cases - g.mean) * (m.cases - g.mean)) / (count(*) - (SELECT count(*) FROM groups)) AS msw
  FROM monthly_cases m JOIN groups g USING (product_id)
)
SELECT m.product_id, m.month, m.cases, g.mean AS fitted, m.cases - g.mean AS residual,
       CASE WHEN g.n > 1 AND msw.msw > 0 THEN (m.cases - g.mean) / sqrt(msw.msw * (1 - 1.0 / g.n)) END AS standardized
FROM monthly_cases m JOIN groups g USING (product_id) CROSS JOIN msw"""

TIER_GROUP_STATISTICS_SQL = "WITH " + COHORT_MONTH_LINES_CTE + """
SELECT product_id, min(cases) AS min, quantile_cont(cases, 0.25) AS q1, quantile_cont(cases, 0.5) AS median,
       quantile_cont(cases, 0.75) AS q3, max(cases) AS max, avg(cases) AS mean, stddev_samp(cases) AS sd,
       count(cases) AS n, count(*) - count(cases) AS missing
FROM monthly_cases GROUP BY product_id"""


def _variance_sql(cells: str, test: str, group: str, columns: str) -> str:
    """F of each ``test`` over the rows (``test``, ``group``, cases) that ``cells`` selects, from plain sums of squares."""
    return f"""WITH {COHORT_MONTH_LINES_CTE},
cells AS ({cells}),
means AS (SELECT {test} AS test, {group} AS grp, count(*) AS n, avg(cases) AS mean FROM cells GROUP BY ALL),
overall AS (SELECT {test} AS test, avg(cases) AS grand, count(*) AS n, count(DISTINCT {group}) AS groups FROM cells GROUP BY ALL),
within AS (SELECT m.test, sum((c.cases - m.mean) ** 2) AS ss_within
           FROM cells c JOIN means m ON c.{test} = m.test AND c.{group} = m.grp GROUP BY m.test),
between_groups AS (SELECT m.test, sum(m.n * (m.mean - o.grand) ** 2) AS ss_between
                   FROM means m JOIN overall o USING (test) GROUP BY m.test)
SELECT {columns}, CASE WHEN groups > 1 AND n > groups AND ss_within > 0
                       THEN (ss_between / (groups - 1)) / (ss_within / (n - groups)) END AS f
FROM overall JOIN within USING (test) JOIN between_groups USING (test)"""


_SUMS = "n, groups - 1 AS df_between, n - groups AS df_within, ss_between, ss_within"
_MEAN = "(SELECT mean FROM means m WHERE m.test = overall.test AND m.grp = '{}')"

TIER_ANOVA_OVERALL_SQL = _variance_sql("SELECT 0 AS one, * FROM monthly_cases", "one", "product_id", "groups, " + _SUMS)

WITHIN_TIER_ANOVA_SQL = _variance_sql(
    "SELECT tier, product_id, cases FROM monthly_cases JOIN (VALUES "
    + ", ".join(f"('{tier}', {p})" for tier, members in TIERS.items() for p in members)
    + ") t(tier, product_id) USING (product_id)", "tier", "product_id", "test AS tier, groups, " + _SUMS)

BETWEEN_TIER_ANOVA_SQL = _variance_sql(
    "SELECT comparison, side, cases FROM monthly_cases JOIN (VALUES "
    + ", ".join(f"({c}, {p}, '{'pooled' if p in pooled else 'rest'}')" for c, members, pooled in COMPARISONS for p in members)
    + ") t(comparison, product_id, side) USING (product_id)", "comparison", "side",
    f"test AS comparison, {_SUMS}, {_MEAN.format('pooled')} AS mean_pooled, {_MEAN.format('rest')} AS mean_rest")

ONE_VS_REST_ANOVA_SQL = _variance_sql(
    "SELECT p.product_id, CASE WHEN m.product_id = p.product_id THEN 'this' ELSE 'rest' END AS side, cases "
    "FROM monthly_cases m CROSS JOIN (SELECT DISTINCT product_id FROM monthly_cases) p", "product_id", "side",
    "test AS product_id, (SELECT m.n FROM means m WHERE m.test = overall.test AND m.grp = 'this') AS n_this, "
    f"{_MEAN.format('this')} AS mean_this, {_MEAN.format('rest')} AS mean_rest")
