"""Regression on panels of units and periods, with an effect of every unit and of every period."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vendlens.functions.distributions import normal_two_sided
from vendlens.runtime import cut_lineage

#: Part of a predictor's squares that rounding may leave when unit and period effects explain it fully.
ROUNDING = 1e-16


def _period_effects(rows: DataFrame, by: str, unit: str, period: str) -> DataFrame:
    """What each period adds to x and y within units, per ``by``, by least squares.

    Only sums per period and per pair of periods reach the driver.  Units with the same periods are counted together
    before their periods are paired.
    """
    own = Window.partitionBy(by, unit)
    centred = rows.select(by, period, *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in ("x", "y")])
    sums = centred.groupBy(by, period).agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y")).collect()
    alike = rows.groupBy(by, unit).agg(F.sort_array(F.collect_list(period)).alias("periods")).groupBy(by, "periods").agg(
        (F.count(F.lit(1)) / F.size("periods")).alias("weight"))
    pairs = alike.select(by, "periods", "weight", F.explode("periods").alias("a")).select(
        by, "a", "weight", F.explode("periods").alias("b")).groupBy(by, "a", "b").agg(F.sum("weight").alias("weight")).collect()
    effects = []
    for group in {r[by] for r in sums}:
        found = [r for r in sums if r[by] == group]
        place = {r[period]: i for i, r in enumerate(found)}
        matrix = np.diag([float(r.n) for r in found])
        for r in pairs:
            if r[by] == group:
                matrix[place[r.a], place[r.b]] -= r.weight
        # A constant can be moved between units and periods, so the matrix is singular; any solution serves.
        solved = np.linalg.lstsq(matrix, np.array([[r.x, r.y] for r in found]), rcond=1e-10)[0]
        effects += [(group, r[period], float(x), float(y)) for r, (x, y) in zip(found, solved)]
    schema = T.StructType([rows.schema[by], rows.schema[period]]).add("x_effect", "double").add("y_effect", "double")
    return rows.sparkSession.createDataFrame(effects, schema)


def two_way_effect(df: DataFrame, y: str, x: str, *, unit: str, period: str, by: str) -> DataFrame:
    """Slope of ``y`` on ``x`` with an effect of every unit and period, one row per value of ``by``.

    Standard errors allow for dependence within a unit.  The estimate is null where unit and period effects explain
    ``x`` fully; the standard error also where fewer than three units have two rows or more.  Each unit has at most one
    row per period, and no value is null.
    """
    rows = cut_lineage(df.select(by, unit, period, F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")))
    own = Window.partitionBy(by, unit)
    left = rows.join(F.broadcast(_period_effects(rows, by, unit, period)), [by, period]).select(
        by, unit, F.col("x").alias("raw"), (F.col("x") - F.col("x_effect")).alias("x"), (F.col("y") - F.col("y_effect")).alias("y"))
    left = left.select(by, unit, "raw", *[(F.col(c) - F.avg(c).over(own)).alias(c) for c in ("x", "y")])
    per_unit = cut_lineage(left.groupBy(by, unit).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("raw") ** 2).alias("raw"), F.sum(F.col("x") ** 2).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy")))
    varies = F.sum("xx") > ROUNDING * F.sum("raw")
    fit = per_unit.groupBy(by).agg(
        F.count(F.lit(1)).alias("units"), F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("repeated"),
        F.sum("xx").alias("squares"), F.when(varies, F.try_divide(F.sum("xy"), F.sum("xx"))).alias("estimate"))
    spread = per_unit.join(F.broadcast(fit), by).groupBy(by).agg(
        F.sum((F.col("xy") - F.col("estimate") * F.col("xx")) ** 2).alias("spread"))
    error = F.when(F.col("repeated") >= 3, F.sqrt("spread") / F.col("squares"))
    return fit.join(spread, by).select(
        by, F.col("units"), F.col("rows").alias("n"), "estimate",
        F.when(F.col("estimate").isNotNull(), error).alias("std_error"),
    ).withColumn("z", F.try_divide("estimate", "std_error")).withColumn("p_value", normal_two_sided("z"))
