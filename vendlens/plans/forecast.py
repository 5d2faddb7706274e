"""Monthly volume of each store in the coming months: its recent level times the season."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import add_months, lit_date
from vendlens.sources.store_months import clean_panel_from
from vendlens.sources.tables import Tables

#: Months up to a store's latest one that make its level.
LEVEL_MONTHS = 24


def store_volume_forecast_from(outlet_months: DataFrame, made_on: str = "2021-01-01", months: int = 6) -> DataFrame:
    """Per store with earlier reports and month from ``made_on``: the volume expected from reports before that day, the
    store's last one, and what was reported since.

    The season is each calendar month's average part of a store's mean, over all stores (12 numbers; 1 where a calendar
    month has no reports).  A store's level is its volume in its latest two years over the season's sum in the same months,
    so that a store that has reported only summer months isn't taken for a large one.
    """
    day = lit_date(made_on)
    known = clean_panel_from(outlet_months.where((F.col("reported_at") < day) & (F.col("period") < day)))
    store = Window.partitionBy("store_id")
    history = known.where((F.col("month") >= F.col("start_date")) & F.col("has_data_ok") & F.col("cpm").isNotNull()).select(
        "store_id", "month", "cpm", F.month("month").alias("part_of_year"))
    season = history.withColumn("part", F.try_divide("cpm", F.avg("cpm").over(store))).groupBy("part_of_year").agg(
        F.avg("part").alias("season"))
    factor = F.coalesce("season", F.lit(1.0))
    recent = F.col("month") > F.add_months(F.max("month").over(store), -LEVEL_MONTHS)
    levels = history.withColumn("recent", recent).join(F.broadcast(season), "part_of_year", "left").groupBy("store_id").agg(
        F.try_divide(F.sum(F.when(F.col("recent"), F.col("cpm"))), F.sum(F.when(F.col("recent"), factor))).alias("level"),
        F.max_by("cpm", "month").alias("last_volume"))
    ahead = levels.select("*", F.explode(F.array(*[lit_date(add_months(made_on, i)) for i in range(months)])).alias("month"))
    actual = clean_panel_from(outlet_months).where(
        F.col("has_data_ok") & F.col("month").between(day, lit_date(add_months(made_on, months - 1)))).select(
        "store_id", "month", F.col("cpm").alias("actual"))
    expected = F.greatest(F.coalesce(F.col("level") * factor, F.lit(0.0)), F.lit(0.0))
    return ahead.withColumn("part_of_year", F.month("month")).join(F.broadcast(season), "part_of_year", "left").join(
        actual, ["store_id", "month"], "left").select("store_id", "month", expected.alias("forecast"), "last_volume", "actual")


def store_volume_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's expected monthly volume for half a year, next to what was reported later."""
    return store_volume_forecast_from(Tables(spark, source_dir).outlet_months)
