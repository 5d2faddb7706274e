"""Descriptive statistics and the tables behind the usual plots.

Quantiles here are exact and interpolate linearly between order statistics
(position 1 + (n - 1) q).  Spark's exact ``percentile`` keeps one counter per
distinct value of a group, so it is used on model-sized tables (one row per
store or per product-month); ``percentile_approx`` is the tool for raw facts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendlens.functions.distributions import normal_density, normal_quantile
from vendlens.operators.ranking import number_rows
from vendlens.operators.totals import with_totals

QUARTILES = (0.25, 0.5, 0.75)


def quartiles(c: str) -> F.Column:
    return F.percentile(F.col(c), list(QUARTILES))


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per numeric column: min, q1, median, q3, mean, max over non-null values and the null count."""
    long = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("_p")
    ).select("_p.*")
    q = F.percentile(F.col("v"), list(QUARTILES))
    return long.groupBy("column_name").agg(
        F.min("v").alias("min"), q.alias("_q"), F.avg("v").alias("mean"), F.max("v").alias("max"),
        F.count_if(F.col("v").isNull()).cast("bigint").alias("nulls"),
    ).select(
        "column_name", "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"), "mean", "max", "nulls",
    )


def group_statistics(df: DataFrame, value: str, group: str) -> DataFrame:
    """Per group: min, quartiles, max, mean, sample sd, n non-null and missing count."""
    v = F.col(value)
    return df.groupBy(group).agg(
        F.min(v).alias("min"), quartiles(value).alias("_q"), F.max(v).alias("max"), F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("sd"), F.count(v).alias("n"), F.count_if(v.isNull()).cast("bigint").alias("missing"),
    ).select(
        group, "min", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
        "max", "mean", "sd", "n", "missing",
    )


def density_histogram(df: DataFrame, value: str, width: float = 1.0) -> DataFrame:
    """Bins of ``width`` centred on its multiples, each covering (c - w/2, c + w/2]."""
    n = df.where(F.col(value).isNotNull()).agg(F.count(F.lit(1)).alias("_n"))
    center = (F.ceil(F.col(value) / width - 0.5) * width)
    counts = df.where(F.col(value).isNotNull()).groupBy(center.alias("center")).agg(F.count(F.lit(1)).alias("count"))
    return with_totals(counts, n).select(
        F.col("center").cast("bigint").alias("center"), "count",
        (F.col("count") / (F.col("_n") * width)).alias("density"),
    )


def box_statistics(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, and the outlier count per group."""
    q = df.groupBy(group).agg(F.count(F.col(value)).alias("n"), quartiles(value).alias("_q")).select(
        group, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = df.join(q, group).withColumn("_lo", F.col("q1") - 1.5 * iqr).withColumn("_hi", F.col("q3") + 1.5 * iqr)
    v = F.col(value)
    whiskers = fenced.groupBy(group).agg(
        F.min(F.when(v >= F.col("_lo"), v)).cast("double").alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).cast("double").alias("upper_whisker"),
    )
    outl = fenced.join(whiskers, group).groupBy(group).agg(
        F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).cast("bigint").alias("outliers")
    )
    return q.join(whiskers, group).join(outl, group).select(
        group, F.col("n").cast("bigint").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )


def pretty_step(span: float, bins: int = 30) -> float:
    """Smallest of 1, 2 or 5 times a power of ten with span / step <= bins."""
    if not span or span <= 0 or not math.isfinite(span):
        return 1.0
    k = math.floor(math.log10(span / bins)) - 1
    while True:
        for m in (1.0, 2.0, 5.0):
            step = m * 10.0 ** k
            if span / step <= bins * (1 + 1e-12):
                return step
        k += 1


def count_histogram(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Counts in bins ((i-1) step, i step] from the bin holding min to the one holding max.

    The step needs the range, a single scalar aggregate; binning is then a
    grouped count, and empty bins come from a generated range of bin indexes.
    """
    v = F.col(value)
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    spark = df.sparkSession
    schema = "lower double, upper double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    step = pretty_step(float(hi) - float(lo), bins)
    idx = F.ceil(v / F.lit(step)).cast("bigint")
    counts = df.where(v.isNotNull()).groupBy(idx.alias("i")).agg(F.count(F.lit(1)).alias("count"))
    first_i, last_i = math.ceil(float(lo) / step), math.ceil(float(hi) / step)
    grid = spark.range(first_i, last_i + 1).withColumnRenamed("id", "i")
    return grid.join(counts, "i", "left").select(
        ((F.col("i") - 1) * step).alias("lower"), (F.col("i") * step).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def normal_qq(df: DataFrame, value: str, order: Sequence[str]) -> DataFrame:
    """Sorted values against normal quantiles, with the quartile line and a 95% pointwise band."""
    ranked = number_rows(df.where(F.col(value).isNotNull()), [value, *order], "rank")
    stats = df.where(F.col(value).isNotNull()).agg(F.count(F.lit(1)).alias("_n"), quartiles(value).alias("_q"))
    n = F.col("_n")
    c = F.when(n <= 10, F.lit(3.0 / 8.0)).otherwise(F.lit(0.5))
    p = (F.col("rank") - c) / (n + 1 - 2 * c)
    z25, z75 = -0.6744897501960817, 0.6744897501960817  # standard normal quartiles
    slope = (F.col("_q")[2] - F.col("_q")[0]) / (z75 - z25)
    intercept = F.col("_q")[0] - slope * z25
    out = with_totals(ranked, stats).withColumn("_p", p).withColumn("theoretical", normal_quantile(F.col("_p")))
    out = out.withColumn("fitted_line", intercept + slope * F.col("theoretical")).withColumn(
        "_se", slope * F.sqrt(F.col("_p") * (1 - F.col("_p")) / n) / normal_density(F.col("theoretical"))
    )
    return out.withColumn("lower_band", F.col("fitted_line") - 1.96 * F.col("_se")).withColumn(
        "upper_band", F.col("fitted_line") + 1.96 * F.col("_se")
    ).drop("_n", "_q", "_p", "_se")
