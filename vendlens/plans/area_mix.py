"""Area mix: does a ZIP area's product mix go with its population composition?

Census values become per-area population shares and size measures; sale
lines become per-area product shares.  The two are matched by ZIP and related
with beta regressions in both directions and a Poisson model of cases per
buying store.  The unit is the area, so results describe areas, not buyers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vendlens.functions.dates import lit_date
from vendlens.functions.distributions import normal_two_sided
from vendlens.operators import beta, glm
from vendlens.operators.totals import with_totals
from vendlens.plans import sales
from vendlens.runtime import cut_lineage, workspace
from vendlens.sources import census, outlets
from vendlens.sources.tables import Tables

FIRST_DAY, LAST_DAY = "2018-01-01", "2019-12-31"

# The eight modelled products, by product code.
MODELLED_CODES = ("FP-01", "FP-02", "FP-03", "FP-04", "FP-05", "FP-06", "FP-07", "FP-08")

SHARES = ("wh", "blac", "hisp", "other")
# Population groups of the baseline and the area share column that matches each.
GROUP_OF_SHARE = {"wh": "white", "blac": "black", "hisp": "hispanic", "other": "other"}
INDICATORS = ("ba", "married", "work", "food", "two_cars")


def share_column(code: str) -> str:
    """Column name of a product code's share in the wide matrix: FP-01 -> fp_01."""
    return code.lower().replace("-", "_")


# ---------------------------------------------------------------- census side


def named_statistics_from(zip_stats: DataFrame, stat_variables: DataFrame) -> DataFrame:
    """Analysis variables per area with their short names; unnamed variables are left out."""
    stats = census.area_statistics_from(zip_stats, stat_variables)
    return stats.withColumn("short_name", census.short_name(F.col("label"))).where(F.col("short_name").isNotNull())


def area_composition_from(named: DataFrame) -> DataFrame:
    """Per area: four population shares and four size measures.

    One pivot keyed on the area (at most one value per area and variable).
    The share denominator sums the eight race and origin groups, skipping
    missing values; a zero total gives null shares.
    """
    wide = named.groupBy("zip").pivot("short_name", list(census.RACE_GROUPS + census.SIZE_MEASURES)).agg(
        F.max("value")
    )
    total = sum(F.coalesce(F.col(g), F.lit(0.0)) for g in census.RACE_GROUPS)
    other = sum(F.coalesce(F.col(g), F.lit(0.0)) for g in census.OTHER_GROUPS)

    def share(c: F.Column) -> F.Column:
        return F.try_divide(c, F.when(total != 0, total))

    return wide.select(
        "zip", *census.SIZE_MEASURES,
        share(F.col("white")).alias("wh"), share(F.col("black")).alias("blac"),
        share(F.col("hispanic")).alias("hisp"), share(other).alias("other"),
    )


def population_baseline_from(named: DataFrame) -> DataFrame:
    """Overall count and share of the white, black, hispanic and other population."""
    group = (
        F.when(F.col("short_name") == "white", "white").when(F.col("short_name") == "black", "black")
        .when(F.col("short_name") == "hispanic", "hispanic")
        .when(F.col("short_name").isin(list(census.OTHER_GROUPS)), "other")
    )
    totals = named.select(group.alias("group"), "value").where(F.col("group").isNotNull()).groupBy("group").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("total")
    )
    groups = named.sparkSession.createDataFrame([(g,) for g in ("white", "black", "hispanic", "other")], "group string")
    totals = groups.join(totals, "group", "left").select("group", F.coalesce("total", F.lit(0.0)).alias("total"))
    grand = totals.agg(F.sum("total").alias("grand"))
    return with_totals(totals, grand).select(
        "group", "total", F.try_divide(F.col("total"), F.col("grand")).alias("share"), "grand"
    )


def over_represented_group_from(composition: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per area, the groups whose share most exceeds their overall share; ties all stay."""
    long = composition.select(
        "zip",
        F.explode(F.array(*[F.struct(F.lit(s).alias("group"), F.col(s).alias("share")) for s in SHARES])).alias("_g"),
    ).select("zip", "_g.group", "_g.share").where(F.col("share").isNotNull())
    base = baseline.select(
        F.create_map(*[x for s, g in GROUP_OF_SHARE.items() for x in (F.lit(g), F.lit(s))])[F.col("group")].alias("group"),
        F.col("share").alias("_base"),
    )
    diffs = long.join(base, "group").select("zip", "group", (F.col("share") - F.col("_base")).alias("diff"))
    w = Window.partitionBy("zip")
    return diffs.withColumn("_top", F.max("diff").over(w)).where(F.col("diff") == F.col("_top")).drop("_top")


def majority_group_from(composition: DataFrame) -> DataFrame:
    label = F.when(F.col("hisp") > 0.5, "hisp").when(F.col("wh") > 0.5, "wh").otherwise("other")
    return composition.select("zip", label.alias("label"))


def _named(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Tables(spark, source_dir)
    return named_statistics_from(t.zip_stats, t.stat_variables)


def recode_census_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Census variable labels mapped to twelve short analysis names."""
    return census.recode_labels_from(Tables(spark, source_dir).stat_variables)


def ingest_area_statistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """The census extract for the 13 analysis variables with labels, one value per area and variable."""
    t = Tables(spark, source_dir)
    return census.area_statistics_from(t.zip_stats, t.stat_variables)


def area_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: shares of white, black, hispanic and other residents and four size measures."""
    return area_composition_from(_named(spark, source_dir))


def population_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overall count and share of the four population groups across all areas."""
    return population_baseline_from(_named(spark, source_dir))


def over_represented_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each area, the group whose share most exceeds its overall share."""
    named = _named(spark, source_dir)
    return over_represented_group_from(area_composition_from(named), population_baseline_from(named))


def majority_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label each area by which of hispanic or white residents exceed half, else other."""
    return majority_group_from(area_composition(spark, source_dir))


def area_indicator_shares_from(ind: DataFrame) -> DataFrame:
    """Five social ratios per area; sums skip nulls, a null or zero denominator gives null."""
    def total(*cols: str) -> F.Column:
        return sum(F.coalesce(F.col(c), F.lit(0)) for c in cols)

    def any_present(*cols: str) -> F.Column:
        cond = None
        for c in cols:
            cond = F.col(c).isNotNull() if cond is None else cond | F.col(c).isNotNull()
        return cond

    def ratio(num: tuple[str, ...], den: tuple[str, ...] | str) -> F.Column:
        if isinstance(den, str):
            d = F.col(den).cast("double")
            den_ok = F.col(den).isNotNull()
        else:
            d = total(*den).cast("double")
            den_ok = any_present(*den)
        n = total(*num).cast("double")
        return F.when(any_present(*num) & den_ok & (d != 0), n / d)

    return ind.select(
        "zip", F.when(F.col("income") >= 0, F.col("income")).alias("income"),
        ratio(("edu_college", "edu_graduate"), ("edu_high_school", "edu_college", "edu_graduate")).alias("ba"),
        ratio(("hh_married",), ("hh_married", "hh_single_parent", "hh_alone")).alias("married"),
        ratio(("work_employed",), "work_total").alias("work"),
        ratio(("benefit_recipients",), "benefit_total").alias("food"),
        ratio(("cars_two", "cars_three_plus"), ("cars_none", "cars_one", "cars_two", "cars_three_plus")).alias("two_cars"),
    )


def area_indicator_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area, five social ratios (degree, married, working, food benefit, two or more cars) with income."""
    return area_indicator_shares_from(Tables(spark, source_dir).zip_indicators)


# ------------------------------------------------------------------ sales side


def area_product_groups_from(lines: DataFrame, flavors: DataFrame, current_outlets: DataFrame,
                             case_codes: Sequence[str] = ()) -> DataFrame:
    """Per area and case product in the period: net quantity (nulls skipped, 0 if none) and buying stores.

    Products with a code of ``case_codes`` count as case products whatever their category.

    Current lines are first reduced to (store, product) totals, so the join
    to the store dimension and the distinct store count see one row per store
    and product however many lines a store has.
    """
    current = sales.current_lines(lines)
    in_period = current.where(
        (F.col("sale_date") >= lit_date(FIRST_DAY)) & (F.col("sale_date") <= lit_date(LAST_DAY))
        & F.col("store_id").isNotNull()
    )
    is_case = F.col("category").contains("CASE") | F.col("product_code").isin(list(case_codes))
    products = flavors.where(is_case).select("product_id", "product_code")
    per_store = in_period.join(products.select("product_id"), "product_id", "left_semi").groupBy(
        "store_id", "product_id"
    ).agg(F.sum("quantity").alias("_net"))
    zips = current_outlets.where(F.col("zip").isNotNull()).select("store_id", "zip")
    per_area = per_store.join(zips, "store_id").groupBy("zip", "product_id").agg(
        F.coalesce(F.sum("_net"), F.lit(0.0)).alias("net"), F.count(F.lit(1)).alias("stores")
    )
    return per_area.join(products, "product_id").select("zip", "product_id", "product_code", "net", "stores")


def area_product_mix_from(groups: DataFrame) -> DataFrame:
    """Groups with non-negative net and their share of the area's net cases."""
    kept = groups.where(F.col("net") >= 0)
    area_total = F.sum("net").over(Window.partitionBy("zip"))
    return kept.withColumn("share", F.try_divide(F.col("net"), F.when(area_total != 0, area_total)))


def _groups(spark: SparkSession, source_dir: str, case_codes: Sequence[str] = ()) -> DataFrame:
    t = Tables(spark, source_dir)
    return area_product_groups_from(t.flavor_lines, t.flavors, outlets.current_outlets_from(t.outlets), case_codes)


def area_product_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and case product: net cases in 2018-2019, buying stores and share of the area's cases."""
    return area_product_mix_from(_groups(spark, source_dir)).select(
        "zip", "product_id", "product_code", "net", "stores", "share"
    )


def area_cases_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area and case product: net cases in 2018-2019 per buying store."""
    return _groups(spark, source_dir).select(
        "zip", "product_id", "product_code", (F.col("net") / F.col("stores")).alias("cases_per_store")
    )


def approx_area_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buying stores per area and product, within the few percent that very large line tables are allowed.

    There is no error in fact: lines are reduced to one row per store and product before they meet the store's area, and
    counting those rows takes less than merging sketches of them would.
    """
    return _groups(spark, source_dir).select("zip", "product_id", F.col("stores").cast("bigint").alias("stores_estimate"))


def area_share_matrix_from(mix: DataFrame) -> DataFrame:
    """Wide area-by-product matrix of shares for the modelled products; null where unsold."""
    wide = mix.groupBy("zip").pivot("product_code", list(MODELLED_CODES)).agg(F.max("share"))
    return wide.select("zip", *[F.col(f"`{c}`").alias(share_column(c)) for c in MODELLED_CODES])


def area_share_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide area-by-product matrix of case shares for the eight modelled products."""
    return area_share_matrix_from(area_product_mix(spark, source_dir))


def modelled_shares_from(mix: DataFrame) -> DataFrame:
    """Areas that have a share for every modelled product, each the sum over the products of its code."""
    wide = mix.groupBy("zip").pivot("product_code", list(MODELLED_CODES)).agg(F.sum("share"))
    return wide.select("zip", *[F.col(f"`{c}`").alias(share_column(c)) for c in MODELLED_CODES]).dropna()


def _open_unit(*cols: str) -> F.Column:
    cond = None
    for c in cols:
        part = (F.col(c) > 0) & (F.col(c) < 1)
        cond = part if cond is None else cond & part
    return cond


def area_model_table_from(composition: DataFrame, matrix: DataFrame) -> DataFrame:
    """Areas with all four population shares strictly inside (0, 1), next to their product shares."""
    return composition.where(_open_unit(*SHARES)).join(matrix, "zip").select(
        "zip", *SHARES, *[share_column(c) for c in MODELLED_CODES]
    )


def area_model_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas with population composition and product shares side by side."""
    return area_model_table_from(area_composition(spark, source_dir), area_share_matrix(spark, source_dir))


# ------------------------------------------------------------------ the models


def _fit_table(spark: SparkSession, fits: dict[str, beta.BetaFit], term_names: dict[str, str] | None = None,
               with_r2: bool = False) -> DataFrame:
    rows = []
    for response, fit in sorted(fits.items()):
        loglik = None if fit.loglik != fit.loglik else float(fit.loglik)
        for term, est, se in zip(fit.terms, fit.coef, fit.se):
            name = (term_names or {}).get(term, term)
            row = [response, name, None if est != est else float(est), None if se != se else float(se), fit.n, loglik]
            if with_r2:
                row.append(None if fit.pseudo_r2 != fit.pseudo_r2 else float(fit.pseudo_r2))
            rows.append(row)
    schema = "response string, term string, estimate double, std_error double, n bigint, loglik double"
    if with_r2:
        schema += ", pseudo_r2 double"
    df = spark.createDataFrame(rows, schema)
    z = F.col("estimate") / F.col("std_error")
    cols = ["response", "term", "estimate", "std_error", z.alias("z"), normal_two_sided(z).alias("p_value"), "n", "loglik"]
    if with_r2:
        cols.append("pseudo_r2")
    return df.select(*cols)


def _product_share_names() -> dict[str, str]:
    return {share_column(c): c for c in MODELLED_CODES}


def responses_on_mix_input(responses: DataFrame, names: Sequence[str], shares: DataFrame) -> DataFrame:
    """Long model input: a row per area and response, where all of ``names`` lie strictly inside (0, 1), with its product shares."""
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("response"), F.col(s).alias("y")) for s in names]))
    return responses.where(_open_unit(*names)).select("zip", each.alias("_r")).select("zip", "_r.*").join(shares, "zip")


def responses_on_mix_from(responses: DataFrame, names: Sequence[str], shares: DataFrame) -> DataFrame:
    """Beta regression of each response on the product shares: one row per response and term.

    A response without a finite maximum, or without any area, has nulls in all but n.
    """
    xs = [share_column(c) for c in MODELLED_CODES]
    fits = beta.beta_regression(cut_lineage(responses_on_mix_input(responses, names, shares)), "response", "y", xs)
    none = np.full(len(xs) + 2, np.nan)
    unfitted = beta.BetaFit(["(Intercept)", *xs, "(phi)"], none, none, n=0, loglik=np.nan, converged=False, iterations=0)
    return _fit_table(responses.sparkSession, {name: fits.get(name, unfitted) for name in names}, _product_share_names())


def _modelled_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return modelled_shares_from(area_product_mix_from(_groups(spark, source_dir, MODELLED_CODES)))


def composition_on_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four beta regressions: each population share on the shares of eight products."""
    return responses_on_mix_from(area_composition(spark, source_dir), SHARES, _modelled_shares(spark, source_dir))


def mix_on_composition_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long model input: one row per product and area with the product share strictly inside (0, 1)."""
    xs = ["wh", "blac", "hisp"]
    table = area_model_table(spark, source_dir)
    long = table.select(
        "zip", *xs,
        F.explode(F.array(*[F.struct(F.lit(c).alias("response"), F.col(share_column(c)).alias("y"))
                            for c in MODELLED_CODES])).alias("_r"),
    ).select("_r.response", "zip", "_r.y", *xs)
    return long.where((F.col("y") > 0) & (F.col("y") < 1))


def _mix_fits(spark: SparkSession, source_dir: str):
    rows = cut_lineage(mix_on_composition_input(spark, source_dir))
    return rows, beta.beta_regression(rows, "response", "y", ["wh", "blac", "hisp"])


def mix_on_composition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Eight beta regressions: each product's area share on white, black and hispanic shares."""
    _, fits = _mix_fits(spark, source_dir)
    return _fit_table(spark, fits, with_r2=True)


def mix_on_composition_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted mean and Pearson residual of each area in the eight product-share regressions."""
    rows, fits = _mix_fits(spark, source_dir)
    return beta.fitted_values(rows, "response", "y", ["wh", "blac", "hisp"], fits).select(
        "response", "zip", "y", "fitted", "residual"
    )


def indicators_on_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five beta regressions: each area social ratio on the shares of eight products."""
    return responses_on_mix_from(area_indicator_shares(spark, source_dir), INDICATORS, _modelled_shares(spark, source_dir))


def area_poisson_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, Poisson regression of area cases per buying store on the area's population shares.

    The four shares sum to one, so the last is aliased with the intercept and
    reported with null statistics.
    """
    comp = area_composition(spark, source_dir).where(
        F.col("wh").isNotNull() & F.col("blac").isNotNull() & F.col("hisp").isNotNull() & F.col("other").isNotNull()
    )
    cps = area_cases_per_store(spark, source_dir).where(
        F.col("product_code").isin(list(MODELLED_CODES)) & (F.col("cases_per_store") >= 0)
    )
    rows = cut_lineage(
        cps.join(comp, "zip").select(F.col("product_code").alias("response"), F.col("cases_per_store").alias("y"), *SHARES)
    )
    fits = glm.poisson_irls(rows, "response", "y", list(SHARES))
    out = []
    for response, fit in sorted(fits.items()):
        for term, est, se in zip(["(Intercept)", *SHARES], fit["coef"], fit["se"]):
            ok = est == est and se == se
            out.append((response, term, float(est) if ok else None, float(se) if ok else None, fit["n"]))
    df = spark.createDataFrame(out, "response string, term string, estimate double, std_error double, n bigint")
    z = F.col("estimate") / F.col("std_error")
    return df.select("response", "term", "estimate", "std_error", z.alias("z"), normal_two_sided(z).alias("p_value"), "n")


# ------------------------------------------------------------ store dimension


def ingest_outlets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current store dimension (latest version, normalised), with earlier versions kept in a history table."""
    t = Tables(spark, source_dir)
    current_path = workspace(spark, source_dir, "outlets_current")
    outlets.write_outlets(t.outlets, current_path, workspace(spark, source_dir, "outlets_history"))
    return spark.read.parquet(current_path).select(*outlets.OUTLET_COLUMNS)


# DuckDB statements over the raw tables that state what the queries above return.
def _sql_label_case(col: str) -> str:
    parts = " ".join(f"WHEN contains({col}, '{p}') THEN '{n}'" for p, n in census.LABEL_NAMES)
    return f"CASE {parts} END"


_CODES = ", ".join(f"'{v}'" for v in census.ANALYSIS_VARIABLES)

NAMED_STATISTICS_CTE = f"""area_statistics AS (
  SELECT s.zip, s.area_name, s.variable, v.label, v.concept, s.value
  FROM (SELECT DISTINCT * FROM zip_stats WHERE variable IN ({_CODES})) s
  LEFT JOIN stat_variables v ON s.variable = v.variable
),
named AS (
  SELECT * FROM (SELECT *, {_sql_label_case('label')} AS short_name FROM area_statistics) WHERE short_name IS NOT NULL
),
wide AS (
  SELECT zip, {", ".join(f"max(CASE WHEN short_name = '{g}' THEN value END) AS {g}"
                        for g in census.RACE_GROUPS + census.SIZE_MEASURES)}
  FROM named GROUP BY zip
),
composition AS (
  SELECT zip, household, household_u18, family, family_u18,
         white / nullif({" + ".join(f"coalesce({g}, 0)" for g in census.RACE_GROUPS)}, 0) AS wh,
         black / nullif({" + ".join(f"coalesce({g}, 0)" for g in census.RACE_GROUPS)}, 0) AS blac,
         hispanic / nullif({" + ".join(f"coalesce({g}, 0)" for g in census.RACE_GROUPS)}, 0) AS hisp,
         ({" + ".join(f"coalesce({g}, 0)" for g in census.OTHER_GROUPS)})
           / nullif({" + ".join(f"coalesce({g}, 0)" for g in census.RACE_GROUPS)}, 0) AS other
  FROM wide
),
baseline_totals AS (
  SELECT g.grp AS "group", coalesce(sum(n.value), 0) AS total
  FROM (VALUES ('white'), ('black'), ('hispanic'), ('other')) g(grp)
  LEFT JOIN named n ON g.grp = CASE WHEN n.short_name IN ('white', 'black', 'hispanic') THEN n.short_name
                                    WHEN n.short_name IN ({", ".join(f"'{g}'" for g in census.OTHER_GROUPS)}) THEN 'other' END
  GROUP BY g.grp
),
baseline AS (
  SELECT "group", total, total / nullif((SELECT sum(total) FROM baseline_totals), 0) AS share,
         (SELECT sum(total) FROM baseline_totals) AS grand
  FROM baseline_totals
)"""

RECODE_CENSUS_LABELS_SQL = f"SELECT variable, label, {_sql_label_case('label')} AS short_name FROM stat_variables"
INGEST_AREA_STATISTICS_SQL = "WITH " + NAMED_STATISTICS_CTE + " SELECT * FROM area_statistics"
AREA_COMPOSITION_SQL = "WITH " + NAMED_STATISTICS_CTE + " SELECT * FROM composition"
POPULATION_BASELINE_SQL = "WITH " + NAMED_STATISTICS_CTE + " SELECT * FROM baseline"
MAJORITY_GROUP_SQL = "WITH " + NAMED_STATISTICS_CTE + """
SELECT zip, CASE WHEN hisp > 0.5 THEN 'hisp' WHEN wh > 0.5 THEN 'wh' ELSE 'other' END AS label FROM composition"""
OVER_REPRESENTED_GROUP_SQL = "WITH " + NAMED_STATISTICS_CTE + """,
diffs AS (
  SELECT zip, 'wh' AS "group", wh - (SELECT share FROM baseline WHERE "group" = 'white') AS diff FROM composition WHERE wh IS NOT NULL
  UNION ALL SELECT zip, 'blac', blac - (SELECT share FROM baseline WHERE "group" = 'black') FROM composition WHERE blac IS NOT NULL
  UNION ALL SELECT zip, 'hisp', hisp - (SELECT share FROM baseline WHERE "group" = 'hispanic') FROM composition WHERE hisp IS NOT NULL
  UNION ALL SELECT zip, 'other', other - (SELECT share FROM baseline WHERE "group" = 'other') FROM composition WHERE other IS NOT NULL
)
SELECT zip, "group", diff FROM (SELECT *, max(diff) OVER (PARTITION BY zip) AS top FROM diffs) WHERE diff = top"""

OUTLETS_CURRENT_CTE = r"""outlets_current AS (
  SELECT store_id, outlet_name,
         CASE WHEN regexp_full_match(split_part(trim(zip), '-', 1), '[0-9]{1,5}')
              THEN lpad(split_part(trim(zip), '-', 1), 5, '0') END AS zip,
         upper(trim(state)) AS state,
         CASE WHEN lower(trim(account_type)) LIKE '%bundle%' THEN 'bundle' ELSE lower(trim(account_type)) END AS account_type,
         account_start, tobacco_purchases, updated_at
  FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY updated_at DESC) AS rn FROM outlets) WHERE rn = 1
)"""

INGEST_OUTLETS_SQL = "WITH " + OUTLETS_CURRENT_CTE + " SELECT * FROM outlets_current"

AREA_GROUPS_CTE = sales.CURRENT_LINES_CTE + ",\n" + OUTLETS_CURRENT_CTE + """,
area_groups AS (
  SELECT o.zip, l.product_id, f.product_code, coalesce(sum(l.quantity), 0) AS net, count(DISTINCT l.store_id) AS stores
  FROM current_lines l
  JOIN flavors f ON l.product_id = f.product_id
  JOIN outlets_current o ON l.store_id = o.store_id
  WHERE f.category LIKE '%CASE%' AND l.sale_date BETWEEN DATE '2018-01-01' AND DATE '2019-12-31' AND o.zip IS NOT NULL
  GROUP BY o.zip, l.product_id, f.product_code
),
mix AS (
  SELECT *, net / nullif(sum(net) OVER (PARTITION BY zip), 0) AS share FROM area_groups WHERE net >= 0
)"""

AREA_PRODUCT_MIX_SQL = "WITH " + AREA_GROUPS_CTE + " SELECT zip, product_id, product_code, net, stores, share FROM mix"
AREA_CASES_PER_STORE_SQL = "WITH " + AREA_GROUPS_CTE + """
SELECT zip, product_id, product_code, net / stores AS cases_per_store FROM area_groups"""
APPROX_AREA_BUYERS_SQL = "WITH " + AREA_GROUPS_CTE + " SELECT zip, product_id, stores AS stores_estimate FROM area_groups"
AREA_SHARE_MATRIX_SQL = "WITH " + AREA_GROUPS_CTE + f"""
SELECT zip, {", ".join(f"max(CASE WHEN product_code = '{c}' THEN share END) AS {share_column(c)}" for c in MODELLED_CODES)}
FROM mix GROUP BY zip"""
AREA_MODEL_TABLE_SQL = "WITH " + AREA_GROUPS_CTE + ",\n" + NAMED_STATISTICS_CTE + f""",
matrix AS (
  SELECT zip, {", ".join(f"max(CASE WHEN product_code = '{c}' THEN share END) AS {share_column(c)}" for c in MODELLED_CODES)}
  FROM mix GROUP BY zip
)
SELECT c.zip, c.wh, c.blac, c.hisp, c.other, {", ".join(f"m.{share_column(c)}" for c in MODELLED_CODES)}
FROM composition c JOIN matrix m ON c.zip = m.zip
WHERE c.wh > 0 AND c.wh < 1 AND c.blac > 0 AND c.blac < 1 AND c.hisp > 0 AND c.hisp < 1 AND c.other > 0 AND c.other < 1"""

AREA_INDICATOR_SHARES_SQL = """
SELECT zip, CASE WHEN income >= 0 THEN income END AS income,
  CASE WHEN (edu_college IS NOT NULL OR edu_graduate IS NOT NULL)
        AND (edu_high_school IS NOT NULL OR edu_college IS NOT NULL OR edu_graduate IS NOT NULL)
        AND coalesce(edu_high_school, 0) + coalesce(edu_college, 0) + coalesce(edu_graduate, 0) <> 0
       THEN (coalesce(edu_college, 0) + coalesce(edu_graduate, 0))
            / (coalesce(edu_high_school, 0) + coalesce(edu_college, 0) + coalesce(edu_graduate, 0)) END AS ba,
  CASE WHEN hh_married IS NOT NULL
        AND coalesce(hh_married, 0) + coalesce(hh_single_parent, 0) + coalesce(hh_alone, 0) <> 0
       THEN hh_married / (coalesce(hh_married, 0) + coalesce(hh_single_parent, 0) + coalesce(hh_alone, 0)) END AS married,
  CASE WHEN work_employed IS NOT NULL AND work_total <> 0 THEN work_employed / work_total END AS work,
  CASE WHEN benefit_recipients IS NOT NULL AND benefit_total <> 0 THEN benefit_recipients / benefit_total END AS food,
  CASE WHEN (cars_two IS NOT NULL OR cars_three_plus IS NOT NULL)
        AND (cars_none IS NOT NULL OR cars_one IS NOT NULL OR cars_two IS NOT NULL OR cars_three_plus IS NOT NULL)
        AND coalesce(cars_none, 0) + coalesce(cars_one, 0) + coalesce(cars_two, 0) + coalesce(cars_three_plus, 0) <> 0
       THEN (coalesce(cars_two, 0) + coalesce(cars_three_plus, 0))
            / (coalesce(cars_none, 0) + coalesce(cars_one, 0) + coalesce(cars_two, 0) + coalesce(cars_three_plus, 0))
  END AS two_cars
FROM zip_indicators"""
