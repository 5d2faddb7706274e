"""What to offer a store next: products it never bought, by the purchase rules that its own baskets trigger.

The rules are the temporal rules 'bought A, later B' of stable one-machine stores.
``backtest_from`` recommends from the baskets up to a cutoff month alone and counts
how many recommendations the stores took up afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import add_months, lit_date, months_since
from vendlens.operators import two_step
from vendlens.operators.totals import with_totals
from vendlens.plans import next_purchase
from vendlens.runtime import cut_lineage, workspace
from vendlens.sources.tables import Tables

#: Least lift of a rule that may recommend, as numerator and denominator.
MIN_LIFT = (11, 10)
#: Last month whose baskets the backtest may learn from.
CUTOFF = "2020-06-01"


def next_products_from(baskets: DataFrame, withdrawn: DataFrame, min_support: float = next_purchase.MIN_SUPPORT) -> DataFrame:
    """Products that each store never bought, with the best rule for each, ranked within the store.

    ``withdrawn`` lists in ``product_id`` what can't be recommended any more.  Ranks follow confidence, then lift, both
    as exact count ratios, then product_id.  Where confidences are equal, the higher lift is that of the rarer product.

    Columns: store_id, rank, product_id, antecedent, confidence, lift.
    """
    mined = two_step.mine_two_steps(baskets, min_support)
    best = two_step.best_consequents(mined, MIN_LIFT).withColumnsRenamed({"sequence_id": "store_id", "item": "product_id"})
    offered = best.join(withdrawn.select("product_id"), "product_id", "left_anti")
    within = Window.partitionBy("store_id").orderBy(
        two_step.exact_ratio(F.col("freq_ab"), F.col("freq_a")).desc(), F.asc("freq_b"), F.asc("product_id"))
    confidence = F.col("freq_ab") / F.col("freq_a")
    return offered.select(
        "store_id", F.row_number().over(within).cast("bigint").alias("rank"), "product_id", "antecedent",
        confidence.alias("confidence"), (confidence / (F.col("freq_b") / F.lit(float(mined.n_sequences)))).alias("lift"))


def store_next_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Named recommendations for every store, written to the recommendation table and read back from it."""
    flavors = Tables(spark, source_dir).flavors
    baskets = cut_lineage(next_purchase.store_month_baskets(spark, source_dir))
    found = next_products_from(baskets, flavors.where(F.col("discontinued_on").isNotNull()))
    names = flavors.select("product_id", F.trim("product_name").alias("product_name"))
    path = workspace(spark, source_dir, "store_next_products")
    found.join(names, "product_id").select(
        "store_id", "rank", "product_id", "product_name", "antecedent", "confidence", "lift"
    ).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backtest_from(baskets: DataFrame, flavors: DataFrame, cutoff: str = CUTOFF,
                  min_support: float = next_purchase.MIN_SUPPORT) -> DataFrame:
    """Per rank: recommendations from baskets up to ``cutoff``, how many were bought later, and the base rate.

    Only stores with baskets on both sides of the cutoff count.  The base rate is the share taken up later among all
    pairs of such a store and a product on offer that it hadn't bought.  Both parts of it come from counts per product
    and store; the pairs themselves are never listed.

    Columns: rank, recommendations, hits, hit_rate, base_rate.
    """
    event = months_since(lit_date(cutoff), next_purchase.EVENT_ORIGIN)
    baskets = cut_lineage(baskets)
    early, late = baskets.where(F.col("event_id") <= event), baskets.where(F.col("event_id") > event)
    withdrawn = flavors.where(F.col("discontinued_on") < lit_date(add_months(cutoff, 1))).select("product_id")
    judged = early.select(F.col("sequence_id").alias("store_id")).distinct().join(
        late.select(F.col("sequence_id").alias("store_id")).distinct(), "store_id", "left_semi")
    judged = cut_lineage(judged)

    def bought(part: DataFrame) -> DataFrame:
        return part.select(F.col("sequence_id").alias("store_id"), F.explode("items").alias("product_id")).distinct()

    offered = cut_lineage(bought(early).select("product_id").distinct().join(withdrawn, "product_id", "left_anti"))
    had = bought(early).join(judged, "store_id", "left_semi").join(offered, "product_id", "left_semi")
    taken = bought(late).join(judged, "store_id", "left_semi").join(offered, "product_id", "left_semi")
    had, taken = cut_lineage(had), cut_lineage(taken)
    new = taken.join(had, ["store_id", "product_id"], "left_anti")
    pairs = judged.count() * offered.count() - had.count()
    base = new.agg(F.try_divide(F.count(F.lit(1)).cast("double"), F.lit(float(pairs))).alias("base_rate"))

    given = next_products_from(early, withdrawn, min_support).select("store_id", "rank", "product_id")
    judged_given = given.join(judged, "store_id", "left_semi")
    hits = judged_given.join(new.withColumn("hit", F.lit(1)), ["store_id", "product_id"], "left")
    by_rank = hits.groupBy("rank").agg(F.count(F.lit(1)).alias("recommendations"), F.count("hit").alias("hits"))
    return with_totals(by_rank, base).select(
        "rank", "recommendations", "hits", (F.col("hits") / F.col("recommendations")).alias("hit_rate"), "base_rate")


def next_products_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hit rate of the store recommendations after June 2020, next to the rate at which stores take up new products anyway."""
    return backtest_from(next_purchase.store_month_baskets(spark, source_dir), Tables(spark, source_dir).flavors)
