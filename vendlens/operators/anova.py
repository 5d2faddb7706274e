"""One-way analysis of variance, its effects and residuals.

Every test is two aggregate levels: per (test, group) count, mean and sum of
squared deviations (Spark's central-moment aggregates merge partial results
exactly, so no single task ever holds a group's rows), then per test the sums
of squares.  Several tests run in one pass when ``by`` names a test key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vendlens.functions.distributions import f_upper
from vendlens.operators.totals import with_totals

_ONE = "_one_test"


def group_moments(df: DataFrame, response: str, keys: Sequence[str]) -> DataFrame:
    """Per key: n non-null responses, their mean and sum of squared deviations."""
    y = F.col(response)
    return df.groupBy(*keys).agg(
        F.count(y).alias("n"),
        F.avg(y).alias("mean"),
        (F.var_pop(y) * F.count(y)).alias("ssd"),
    )


def _with_test_key(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if by:
        return df, list(by)
    return df.withColumn(_ONE, F.lit(0)), [_ONE]


def anova_table(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sums of squares, F and p from a per-group table with columns n, mean, ssd."""
    groups = groups.where(F.col("n") > 0)
    totals = groups.groupBy(*by).agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"),
        F.sum("ssd").alias("ss_within"),
    )
    between = (
        groups.join(totals.select(*by, "_grand"), list(by))
        .groupBy(*by)
        .agg(F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ss_between"))
    )
    t = totals.join(between, list(by))
    k, n = F.col("groups"), F.col("n")
    ssb, ssw = F.col("ss_between"), F.col("ss_within")
    ok = (k > 1) & (n > k) & (ssw > 0)
    f = F.when(ok, (ssb / (k - 1)) / (ssw / (n - k)))
    return t.select(
        *by,
        k.cast("bigint").alias("groups"),
        n.cast("bigint").alias("n"),
        (k - 1).cast("bigint").alias("df_between"),
        (n - k).cast("bigint").alias("df_within"),
        ssb.alias("ss_between"),
        ssw.alias("ss_within"),
        f.alias("f"),
        f_upper(f, (k - 1).cast("double"), (n - k).cast("double")).alias("p_value"),
    )


def one_way_anova(df: DataFrame, response: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per test: groups, n, df_between, df_within, ss_between, ss_within, f, p_value."""
    df, keys = _with_test_key(df, by)
    table = anova_table(group_moments(df, response, [*keys, group]), keys)
    return table.drop(_ONE) if not by else table


def two_group_p_value(a: Column, b: Column) -> Column:
    """p-value of the analysis of variance of two groups, from structs with n, mean and ssd; null where it has none."""
    n = a["n"] + b["n"]
    ss_within = a["ssd"] + b["ssd"]
    ss_between = a["n"] * b["n"] / n * (a["mean"] - b["mean"]) ** 2
    return F.when((n > 2) & (ss_within > 0), f_upper(ss_between / (ss_within / (n - 2)), 1.0, (n - 2).cast("double")))


def leader_tiers(groups: DataFrame, key: str, level: float = 0.05) -> DataFrame:
    """Tiers of groups of about the same mean, from a table with columns ``key``, n, mean and ssd.

    Groups come by descending mean, ties by ``key``.  The first leads tier 1.  Each next one is tested against the leader
    of the current tier and opens the next tier where p < ``level``, or where there is no p and the means differ.  Every
    step needs the leader before it, so the fold runs over one array with an entry per group; tests and rows of the
    result come from its leaders alone.

    Columns: ``key``, tier, leader, n, mean, p_value (of the test that placed the group; null for the first).
    """
    entry = F.struct((-F.col("mean")).alias("order"), F.col(key).alias("key"), "n", "mean", "ssd")
    sorted_groups = groups.where(F.col("n") > 0).agg(F.sort_array(F.collect_list(entry)).alias("g")).where(F.size("g") > 0)

    def opens(leader: Column, group: Column) -> Column:
        return F.coalesce(two_group_p_value(leader, group) < level, leader["mean"] != group["mean"])

    def step(state: Column, group: Column) -> Column:
        place = state["place"] + 1
        new = opens(F.element_at(F.col("g"), F.element_at(state["starts"], -1)), group)
        return F.struct(place.alias("place"), F.when(new, F.concat(state["starts"], F.array(place))).otherwise(
            state["starts"]).alias("starts"))

    start = F.struct(F.lit(1).alias("place"), F.array(F.lit(1)).alias("starts"))
    folded = sorted_groups.select("g", F.aggregate(F.slice("g", 2, F.size("g")), start, step)["starts"].alias("starts"))
    tiers = folded.select("g", "starts", F.posexplode("starts").alias("_i", "_start")).select(
        (F.col("_i") + 1).alias("tier"), F.element_at("g", F.col("_start")).alias("leader"),
        F.when(F.col("_i") > 0, F.element_at("g", F.get("starts", F.col("_i") - 1))).alias("before"),
        F.slice("g", F.col("_start"), F.coalesce(F.get("starts", F.col("_i") + 1), F.size("g") + 1) - F.col("_start")).alias("members"),
    )
    placed = tiers.select("tier", "leader", "before", F.explode("members").alias("m"))
    compared = F.when(F.col("m.key") == F.col("leader.key"), F.col("before")).otherwise(F.col("leader"))
    return placed.withColumn("_with", compared).select(
        F.col("m.key").alias(key), F.col("tier").cast("int").alias("tier"), F.col("leader.key").alias("leader"), "m.n", "m.mean",
        F.when(F.col("_with").isNotNull(), two_group_p_value(F.col("_with"), F.col("m"))).alias("p_value"))


def anova_effects(df: DataFrame, response: str, group: str) -> DataFrame:
    """Sum-to-zero effects: group mean minus the unweighted mean of group means."""
    g = group_moments(df, response, [group]).where(F.col("n") > 0)
    grand = g.agg(F.avg("mean").alias("grand"))
    return with_totals(g, grand).select(
        group, F.col("n").cast("bigint").alias("n"), "mean", (F.col("mean") - F.col("grand")).alias("effect"), "grand"
    )


def anova_residuals(df: DataFrame, response: str, group: str) -> DataFrame:
    """Input rows with fitted (group mean), residual and standardized residual."""
    g = group_moments(df, response, [group]).where(F.col("n") > 0)
    msw = g.agg(
        F.try_divide(F.sum("ssd"), (F.sum("n") - F.count(F.lit(1))).cast("double")).alias("_msw")
    )
    fitted = with_totals(g, msw).select(group, F.col("mean").alias("fitted"), F.col("n").alias("_nj"), "_msw")
    out = df.where(F.col(response).isNotNull()).join(fitted, group)
    resid = F.col(response) - F.col("fitted")
    scale = F.col("_msw") * (1.0 - 1.0 / F.col("_nj"))
    return (
        out.withColumn("residual", resid)
        .withColumn("standardized", F.when((F.col("_nj") > 1) & (F.col("_msw") > 0), resid / F.sqrt(scale)))
        .drop("_nj", "_msw")
    )
