"""Sale lines of case products: current versions, months and names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.functions.dates import lit_date, month_floor
from vendlens.functions.text import contains_ci
from vendlens.operators.versions import latest_version
from vendlens.sources.tables import Tables

LINE_COLUMNS = ("store_id", "product_id", "sale_date", "quantity")


def current_lines(lines: DataFrame, columns: Sequence[str] = LINE_COLUMNS) -> DataFrame:
    """Each line_id's latest version by loaded_at, carrying only ``columns``.

    Filters on the line must be applied after this step: a correction can move
    a line out of a date range or to another product.
    """
    return latest_version(lines, ["line_id"], "loaded_at", list(columns))


def case_products(flavors: DataFrame, pattern: str = "case") -> DataFrame:
    """Products whose category holds ``pattern`` in any case; a null category is out."""
    return flavors.where(contains_ci("category", pattern)).select("product_id", "product_name")


def case_sales_from(current: DataFrame, flavors: DataFrame) -> DataFrame:
    """Current case-product lines with a non-null, non-zero quantity and a sale date.

    The product dimension is small and joined by product_id; Spark's size
    check (static statistics, then adaptive execution at run time) decides
    whether it is broadcast.
    """
    kept = current.where(
        F.col("quantity").isNotNull() & (F.col("quantity") != 0) & F.col("sale_date").isNotNull()
    )
    return kept.join(case_products(flavors), "product_id").select(
        "line_id", "store_id", "product_id", "product_name",
        month_floor("sale_date").alias("month"), "quantity",
    )


def case_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale lines of case products with their month, non-zero quantity and product name."""
    t = Tables(spark, source_dir)
    return case_sales_from(current_lines(t.flavor_lines), t.flavors)


def products_per_store_from(sales: DataFrame, year: int) -> DataFrame:
    """Distinct trimmed product names each store bought in ``year``; returns count like purchases."""
    in_year = sales.where(
        (F.col("month") >= lit_date(f"{year}-01-01"))
        & (F.col("month") < lit_date(f"{year + 1}-01-01"))
        & F.col("store_id").isNotNull()
    )
    return in_year.groupBy("store_id").agg(
        F.count_distinct(F.trim(F.col("product_name"))).cast("bigint").alias("products")
    )


def products_per_store(spark: SparkSession, source_dir: str, year: int = 2019) -> DataFrame:
    """Number of distinct case product names each store bought in a year."""
    return products_per_store_from(case_sales(spark, source_dir), year)


def lines_per_store_month_product(sales: DataFrame, since: str, excluded: Sequence[int] = ()) -> DataFrame:
    """Pre-aggregate case lines to (store, month, product): lines and cases.

    Shrinks the fact side before it meets a cohort, so a store holding a large
    share of all lines arrives at the join as at most months x products rows.
    """
    rows = sales.where((F.col("month") >= lit_date(since)) & F.col("store_id").isNotNull())
    if excluded:
        rows = rows.where(~F.col("product_id").isin(list(excluded)))
    return rows.groupBy("store_id", "month", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("cases")
    )


def approx_product_month_quantiles_from(case_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per product: number of (store, product, month) groups and approximate quartiles of their cases.

    ``percentile_approx`` keeps a bounded sketch per product, merged map-side,
    so no product's groups are ever gathered in one task; with accuracy A the
    rank error is at most n / A.
    """
    per = case_lines.where(F.col("store_id").isNotNull()).groupBy("store_id", "product_id", "month").agg(
        F.sum("quantity").alias("cases")
    )
    q = F.percentile_approx("cases", [0.25, 0.5, 0.75], accuracy)
    return per.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "product_id", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )


def approx_product_month_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of monthly cases per store, product and month, per product."""
    return approx_product_month_quantiles_from(case_sales(spark, source_dir))


# DuckDB statements over the raw tables that state what the queries above return.
CURRENT_LINES_CTE = """current_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM flavor_lines
  ) WHERE rn = 1
)"""

CASE_SALES_CTE = CURRENT_LINES_CTE + """,
case_sales AS (
  SELECT l.line_id, l.store_id, l.product_id, f.product_name,
         CAST(date_trunc('month', l.sale_date) AS DATE) AS month, l.quantity
  FROM current_lines l JOIN flavors f ON l.product_id = f.product_id
  WHERE lower(f.category) LIKE '%case%' AND l.quantity IS NOT NULL AND l.quantity <> 0
    AND l.sale_date IS NOT NULL
)"""

PRODUCTS_PER_STORE_CTE = CASE_SALES_CTE + """,
products_per_store AS (
  SELECT store_id, count(DISTINCT trim(product_name)) AS products FROM case_sales
  WHERE month >= DATE '2019-01-01' AND month < DATE '2020-01-01' AND store_id IS NOT NULL
  GROUP BY store_id
)"""

CASE_SALES_SQL = "WITH " + CASE_SALES_CTE + " SELECT * FROM case_sales"

PRODUCTS_PER_STORE_SQL = "WITH " + PRODUCTS_PER_STORE_CTE + " SELECT * FROM products_per_store"
