"""Ingestion jobs over a source folder; each writes its tables and returns what it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vendlens.plans import sales
from vendlens.runtime import workspace, write_snapshot
from vendlens.sources import sale_lines, store_months
from vendlens.sources.tables import Tables


def ingest_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current, valid sale lines written to a month-partitioned clean table; rejects go to quarantine."""
    clean = workspace(spark, source_dir, "sale_lines_clean")
    sale_lines.ingest(Tables(spark, source_dir).flavor_lines, clean, workspace(spark, source_dir, "sale_lines_quarantine"))
    return sale_lines.read_clean(spark, clean)


def quarantine_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sale lines that fail validation, with the first failing reason, written to quarantine."""
    path = workspace(spark, source_dir, "sale_lines_quarantine")
    current = sale_lines.current_versions(Tables(spark, source_dir).flavor_lines)
    write_snapshot(sale_lines.quarantine_rows(current), path, "reason")
    return sale_lines.read_quarantine(spark, path)


def upsert_sale_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily load batches merged in day order into a persistent target keyed on line_id."""
    return sale_lines.upsert(spark, Tables(spark, source_dir).flavor_lines, workspace(spark, source_dir, "sale_lines_target"))


def ingest_store_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean store-by-month panel, written by month; a rerun rewrites changed months only."""
    path = workspace(spark, source_dir, "store_months")
    store_months.write_panel(spark, store_months.clean_panel_from(Tables(spark, source_dir).outlet_months), path)
    return store_months.read_panel(spark, path)


# DuckDB statements over the raw tables that state what the queries above return.
_VALID = ("store_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL "
          "AND sale_date BETWEEN DATE '2016-07-01' AND DATE '2021-06-30'")

INGEST_SALE_LINES_SQL = "WITH " + sales.CURRENT_LINES_CTE + f"""
SELECT line_id, invoice_no, store_id, product_id, sale_date, quantity, unit_price, lower(trim(channel)) AS channel,
       loaded_at, CAST(date_trunc('month', sale_date) AS DATE) AS month
FROM current_lines WHERE {_VALID}"""

QUARANTINE_SALE_LINES_SQL = "WITH " + sales.CURRENT_LINES_CTE + """
SELECT * FROM (
  SELECT line_id, store_id, product_id, sale_date,
         CASE WHEN store_id IS NULL THEN 'no_store' WHEN product_id IS NULL THEN 'no_product'
              WHEN sale_date IS NULL THEN 'no_date'
              WHEN sale_date < DATE '2016-07-01' OR sale_date > DATE '2021-06-30' THEN 'date_out_of_range' END AS reason
  FROM current_lines
) WHERE reason IS NOT NULL"""

UPSERT_SALE_LINES_SQL = "WITH " + sales.CURRENT_LINES_CTE + " SELECT * FROM current_lines"

STREAM_MONTHLY_PRODUCT_CASES_SQL = "WITH " + sales.CURRENT_LINES_CTE + """
SELECT product_id, CAST(date_trunc('month', sale_date) AS DATE) AS month, sum(quantity) AS cases, count(*) AS lines
FROM current_lines
WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
  AND sale_date BETWEEN DATE '2016-07-01' AND DATE '2021-06-30'
GROUP BY 1, 2"""

INGEST_STORE_MONTHS_SQL = """
SELECT store_id, month, start_date, machines, lower(trim(has_data)) = 'yes' AS has_data_ok,
       lower(program) LIKE '%bundle%' AS bundle, cpm, reported_at
FROM (
  SELECT *, CAST(date_trunc('month', period) AS DATE) AS month,
         row_number() OVER (PARTITION BY store_id, date_trunc('month', period) ORDER BY reported_at DESC, period DESC) AS rn
  FROM outlet_months
) WHERE rn = 1"""
