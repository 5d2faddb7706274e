"""How sales figures settle and how long products last: late lines by month, and repeat purchases by store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import add_months, lit_date, month_floor, months_since
from vendlens.plans import sales
from vendlens.sources.tables import Tables

FIRST_MONTH, LAST_MONTH = "2016-07-01", "2021-06-01"


def month_completeness_from(lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH, delays: int = 24) -> DataFrame:
    """Per month ``first``..``last`` and delay of 0..``delays`` months: the sales total as it was known then, and as it is now.

    At delay 0 the month has just ended.  A version of a line is known from its load until the next one's, wherever that
    one moves the line, so each version counts for a run of delays.  Versions are summed by month and run before the runs
    are spread over the delays; repeats of a version replace each other at once.  Months and delays that the loads don't
    reach yet are absent; those without lines have zeros.
    """
    line = Window.partitionBy("line_id").orderBy("loaded_at")
    versions = lines.select("line_id", "product_id", "sale_date", "quantity", "loaded_at",
                            F.lead("loaded_at").over(line).alias("replaced_at"))
    in_range = versions.where((F.col("sale_date") >= lit_date(first)) & (F.col("sale_date") < lit_date(add_months(last, 1))))
    at = months_since("sale_date", first)
    counted = F.col("product_id").isNotNull() & F.col("quantity").isNotNull()
    runs = in_range.groupBy(
        at.alias("at"), F.greatest(months_since("loaded_at", first) - at, F.lit(0)).alias("since"),
        (months_since("replaced_at", first) - at).alias("until"),
    ).agg(F.count_if(counted).alias("lines"), F.sum(F.when(counted, F.col("quantity"))).alias("cases"),
          F.max(months_since("loaded_at", first)).alias("newest"))
    is_last = F.col("until").isNull()
    still = F.coalesce(F.col("until") - 1, F.lit(delays))
    reached = F.when(F.col("since") <= F.least(still, F.lit(delays)), F.sequence("since", F.least(still, F.lit(delays))))
    # Delay -1 carries what holds for the whole month.
    parts = runs.select("at", "lines", "cases", "newest", F.when(is_last, F.col("cases")).alias("final"), F.explode(
        F.concat(F.array(F.lit(-1)), F.coalesce(reached, F.array().cast("array<int>")))).alias("delay"))
    found = parts.groupBy("at", "delay").agg(F.sum("lines").alias("lines"), F.sum("cases").alias("cases"),
                                             F.sum("final").alias("final_cases"), F.max("newest").alias("newest"))
    span = months_since(lit_date(last), first)
    grid = found.agg(F.max("newest").alias("newest")).select("newest", F.explode(F.sequence(F.lit(0), span)).alias("at")).select(
        "newest", "at", F.explode(F.sequence(F.lit(0), F.lit(delays))).alias("delay")).where("at + delay + 1 <= newest")
    known = found.where("delay >= 0").select("at", "delay", "lines", "cases")
    final = found.where("delay = -1").select("at", "final_cases")
    zero = F.lit(0.0)
    return grid.drop("newest").join(known, ["at", "delay"], "left").join(final, "at", "left").select(
        F.add_months(lit_date(first), F.col("at")).alias("month"), "delay", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.coalesce("cases", zero).alias("cases"), F.coalesce("final_cases", zero).alias("final_cases"),
    ).withColumn("share", F.try_divide("cases", "final_cases"))


def month_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How complete each month's sales total was as late lines and corrections came in."""
    return month_completeness_from(Tables(spark, source_dir).flavor_lines)


def product_retention_from(case_lines: DataFrame, first: str = FIRST_MONTH, last: str = LAST_MONTH) -> DataFrame:
    """Per product name and number of months after a store's first purchase: stores observed that long, buying then, and
    buying then or later.

    Lines are reduced to the months in which a store bought a product; what follows counts (start, last purchase) pairs.
    """
    bought = case_lines.where(
        F.col("store_id").isNotNull() & (F.col("quantity") > 0) & F.col("month").between(lit_date(first), lit_date(last))
    ).select("store_id", F.trim("product_name").alias("product_name"), months_since("month", first).alias("at")).distinct()
    pair = Window.partitionBy("store_id", "product_name")
    start = F.min("at").over(pair)
    counts = bought.select(
        "product_name", (F.col("at") - start).alias("after"), (F.max("at").over(pair) - start).alias("stayed"),
        (months_since(lit_date(last), first) - start).alias("observed"),
    ).groupBy("product_name", "after", "stayed", "observed").agg(F.count(F.lit(1)).alias("n"))
    none = F.lit(0).cast("bigint")

    def entry(after, stores, buying, staying):
        return F.struct(after.alias("months_after"), stores.alias("stores"), buying.alias("buying"), staying.alias("staying"))

    n = F.col("n")
    # A pair's first month stands for the pair: it is observed for each number of months up to the end.
    whole = F.when(F.col("after") == 0, F.transform(F.sequence(F.lit(0), F.col("observed")), lambda m: entry(
        m, n, none, F.when(m <= F.col("stayed"), n).otherwise(none))))
    one = F.array(entry(F.col("after"), none, n, none))
    spread = counts.select("product_name", F.explode(F.when(whole.isNull(), one).otherwise(F.concat(one, whole))).alias("e"))
    return spread.groupBy("product_name", F.col("e.months_after").alias("months_after")).agg(
        *[F.sum(f"e.{c}").alias(c) for c in ("stores", "buying", "staying")]).select(
        "*", (F.col("buying") / F.col("stores")).alias("buying_share"), (F.col("staying") / F.col("stores")).alias("staying_share"))


def product_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many stores still buy a product one, two and more months after they first bought it."""
    return product_retention_from(sales.case_sales(spark, source_dir))


# DuckDB statements over the raw tables that state what the queries above return.
MONTH_COMPLETENESS_SQL = """WITH versions AS (SELECT DISTINCT line_id, product_id, sale_date, quantity, loaded_at FROM flavor_lines),
newest AS (SELECT max(loaded_at) AS newest FROM versions WHERE sale_date BETWEEN DATE '2016-07-01' AND DATE '2021-06-30'),
months AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2016-07-01', TIMESTAMP '2021-06-01', INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (
  SELECT month, delay, month + to_months(CAST(delay + 1 AS INTEGER)) AS moment
  FROM months CROSS JOIN (SELECT unnest(range(25)) AS delay)
),
moments AS (SELECT DISTINCT moment FROM grid UNION SELECT TIMESTAMP '9999-01-01'),
known AS (
  SELECT moment, line_id, max_by(struct_pack(p := product_id, d := sale_date, q := quantity), loaded_at) AS v
  FROM versions JOIN moments ON loaded_at < moment GROUP BY moment, line_id
),
totals AS (
  SELECT moment, CAST(date_trunc('month', v.d) AS DATE) AS month, count(*) AS lines, sum(v.q) AS cases FROM known
  WHERE v.p IS NOT NULL AND v.d IS NOT NULL AND v.q IS NOT NULL GROUP BY ALL
)
SELECT g.month, CAST(g.delay AS INTEGER) AS delay, coalesce(t.lines, 0) AS lines, coalesce(t.cases, 0) AS cases,
       coalesce(f.cases, 0) AS final_cases, CASE WHEN f.cases <> 0 THEN coalesce(t.cases, 0) / f.cases END AS share
FROM grid g LEFT JOIN totals t ON t.month = g.month AND t.moment = g.moment
LEFT JOIN totals f ON f.month = g.month AND f.moment = TIMESTAMP '9999-01-01'
WHERE g.moment <= (SELECT newest FROM newest)"""

PRODUCT_RETENTION_SQL = "WITH " + sales.CASE_SALES_CTE + """,
bought AS (
  SELECT DISTINCT store_id, trim(product_name) AS product_name, date_diff('month', DATE '2016-07-01', month) AS bought_at
  FROM case_sales
  WHERE store_id IS NOT NULL AND quantity > 0 AND month BETWEEN DATE '2016-07-01' AND DATE '2021-06-01'
),
pairs AS (SELECT store_id, product_name, min(bought_at) AS start, max(bought_at) AS final FROM bought GROUP BY ALL),
grid AS (SELECT product_name, unnest(range(60 - min(start))) AS months_after FROM pairs GROUP BY product_name)
SELECT product_name, CAST(months_after AS INTEGER) AS months_after, count(*) AS stores, count(b.bought_at) AS buying,
       count(*) FILTER (final - start >= months_after) AS staying, buying / stores AS buying_share, staying / stores AS staying_share
FROM grid g JOIN pairs p USING (product_name) LEFT JOIN bought b
  ON b.store_id = p.store_id AND b.product_name = p.product_name AND b.bought_at = p.start + g.months_after
WHERE p.start + months_after <= 59 GROUP BY ALL"""
