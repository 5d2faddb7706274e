"""Patterns 'item set A, later item set B' and the rules they give, counted by classes of item sets.

A sequence holds <A, B> exactly when its first basket with A comes before its
last basket with B.  Item sets that the same sequences hold first at the same
events therefore start patterns with equal counts, and item sets held last at
the same events end patterns with equal counts.  Few sequences make many such
sets, so pairs of classes are counted, compared and summarised, and item sets
are put in only where rows are returned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendlens.operators.ranking import number_rows
from vendlens.operators.sequences import (
    BETWEEN_SIDES, PATTERN_SCHEMA, broadcast_if_small, frequent_itemset_occurrences, itemset_dictionary, min_count,
    salted_join, sequence_count, side_label)
from vendlens.runtime import cut_lineage


@dataclass(frozen=True)
class TwoStepPatterns:
    """Frequent item sets with their classes, the frequent pairs of classes, and who holds which class.

    ``sets``: set_id, itemset, label, freq, first_class, last_class.
    ``pairs``: first_class, last_class, freq_ab, freq_a, freq_b.
    ``holders``: sequence_id, first_class; a sequence holds all sets of a class or none.
    """

    sets: DataFrame
    pairs: DataFrame
    holders: DataFrame
    n_sequences: int


def _classes(held: DataFrame, event: str, name: str) -> DataFrame:
    """(set_id, ``name``): the smallest set that the same sequences hold at the same ``event``.

    Sets are grouped by a hash and compared with the smallest one of their
    group; one that differs after all gets a class of its own.
    """
    hashed = held.groupBy("set_id").agg(
        F.count(F.lit(1)).alias("freq"), F.bit_xor(F.xxhash64("sequence_id", event)).alias("_hash")
    )
    smallest = hashed.groupBy("freq", "_hash").agg(F.min("set_id").alias("_like"))
    likely = hashed.join(smallest, ["freq", "_hash"]).select("set_id", "freq", "_like")
    other = held.select(F.col("set_id").alias("_like"), "sequence_id", event)
    same = held.join(likely, "set_id").join(other, ["_like", "sequence_id", event]).groupBy("set_id", "freq", "_like").agg(
        F.count(F.lit(1)).alias("_same")
    )
    equal = same.where(F.col("_same") == F.col("freq")).select("set_id", "_like")
    return hashed.select("set_id").join(equal, "set_id", "left").select(
        "set_id", F.coalesce("_like", "set_id").alias(name)
    )


def mine_two_steps(baskets: DataFrame, min_support: float, target_pairs: int = 1_000_000) -> TwoStepPatterns:
    """Item sets, and pairs of their classes, held by at least ``min_support`` of the sequences."""
    n = sequence_count(baskets)
    threshold = min_count(n, min_support)
    occurrences = cut_lineage(frequent_itemset_occurrences(baskets, threshold))
    ids = cut_lineage(itemset_dictionary(occurrences))
    held = cut_lineage(
        occurrences.join(broadcast_if_small(ids), "itemset").groupBy("sequence_id", "set_id").agg(
            F.min("event_id").alias("first"), F.max("event_id").alias("last")
        )
    )
    sets = cut_lineage(
        ids.withColumn("label", side_label(F.col("itemset"))).join(held.groupBy("set_id").agg(F.count(F.lit(1)).alias("freq")), "set_id")
        .join(_classes(held, "first", "first_class"), "set_id").join(_classes(held, "last", "last_class"), "set_id")
    )
    firsts = held.join(
        sets.where("set_id = first_class").select("set_id", "first_class", F.col("freq").alias("freq_a")), "set_id"
    ).select("sequence_id", "first_class", "freq_a", "first")
    lasts = held.join(
        sets.where("set_id = last_class").select("set_id", "last_class", F.col("freq").alias("freq_b")), "set_id"
    ).select("sequence_id", "last_class", "freq_b", "last")
    pairs = cut_lineage(
        salted_join(firsts, lasts, "first_class", target_pairs).where(F.col("last") > F.col("first"))
        .groupBy("first_class", "last_class", "freq_a", "freq_b").agg(F.count(F.lit(1)).alias("freq_ab"))
        .where(F.col("freq_ab") >= threshold)
    )
    return TwoStepPatterns(sets, pairs, firsts.select("sequence_id", "first_class"), n)


def _with_antecedents(mined: TwoStepPatterns, sets: DataFrame) -> DataFrame:
    """Pairs of classes with each of ``sets`` that belongs to the first class."""
    members = sets.select("first_class", F.col("set_id").alias("a_id"), F.col("itemset").alias("antecedent"),
                          F.col("label").alias("_a_label"))
    return mined.pairs.join(broadcast_if_small(members, "antecedent"), "first_class")


def _with_consequents(mined: TwoStepPatterns, started: DataFrame) -> DataFrame:
    """Rules from antecedents and last classes; dealt by both first, as classes differ much in size."""
    members = mined.sets.select("last_class", F.col("itemset").alias("consequent"), F.col("label").alias("_c_label"))
    spread = started.repartition("a_id", "last_class")
    n = float(mined.n_sequences)
    confidence = F.col("freq_ab") / F.col("freq_a")
    return spread.join(broadcast_if_small(members, "consequent"), "last_class").select(
        "antecedent", "consequent", (F.col("freq_ab") / n).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("freq_b") / n)).alias("lift"), "freq_ab", "freq_a", "freq_b",
        F.concat("_a_label", F.lit(BETWEEN_SIDES), "_c_label").alias("label"),
    )


def two_step_rules(mined: TwoStepPatterns) -> DataFrame:
    """Rules A => B with the counts behind their measures.

    Columns: antecedent, consequent, support, confidence, lift, freq_ab, freq_a, freq_b, and label, such as <{1,6}> => <{9}>.
    """
    return _with_consequents(mined, _with_antecedents(mined, mined.sets))


def exact_ratio(part: F.Column, whole: F.Column) -> F.Column:
    """A whole number that grows with part / whole and is equal for equal ratios; both below 2**31, part <= whole."""
    scaled = F.shiftleft(part.cast("bigint"), 31)
    rest = F.shiftleft(scaled % whole, 31)
    return F.shiftleft(F.call_function("div", scaled, whole), 31) + F.call_function("div", rest, whole)


def best_consequents(mined: TwoStepPatterns, min_lift: tuple[int, int]) -> DataFrame:
    """For each sequence and single item that it never holds, the best rule whose antecedent it holds.

    A rule counts when its lift is at least ``min_lift``, a fraction given as (numerator, denominator).  The best one has
    the highest confidence, then the fewest antecedent items, then the antecedent that is smaller number by number.  All
    sets of one class are held together and give equal confidences, so one set speaks for its class; and rules are put in
    order once, so that each sequence only keeps a smallest number per item.

    Columns: sequence_id, item, antecedent, freq_ab, freq_a, freq_b.
    """
    shortest = mined.sets.groupBy("first_class").agg(
        F.min(F.struct(F.size("itemset").alias("size"), F.col("itemset").alias("antecedent"))).alias("_a"))
    items = mined.sets.where(F.size("itemset") == 1).select("last_class", "first_class", F.col("itemset")[0].alias("item"))
    ab, n, a, b = (c.cast("decimal(11,0)") for c in (
        F.col("freq_ab"), F.lit(mined.n_sequences), F.col("freq_a"), F.col("freq_b")))
    lifted = ab * n * min_lift[1] >= a * b * min_lift[0]
    rules = mined.pairs.where(lifted).join(items.drop("first_class"), "last_class").join(shortest, "first_class").select(
        "first_class", "item", "_a.size", "_a.antecedent", "freq_ab", "freq_a", "freq_b")
    confidence = exact_ratio(F.col("freq_ab"), F.col("freq_a"))
    ordered = number_rows(rules, [confidence.desc(), F.asc("size"), F.asc("antecedent"), F.asc("item")], "place")
    reached = mined.holders.join(broadcast_if_small(ordered.select("first_class", "item", "place", "antecedent"), "antecedent")
                                 .drop("antecedent"), "first_class")
    owned = mined.holders.join(items.select("first_class", "item"), "first_class").select("sequence_id", "item")
    best = reached.groupBy("sequence_id", "item").agg(F.min("place").alias("place")).join(owned, ["sequence_id", "item"], "left_anti")
    return best.join(ordered.drop("item", "first_class", "size"), "place").drop("place")


def two_step_patterns(mined: TwoStepPatterns) -> DataFrame:
    """Patterns of one or two item sets: sequence, sets, freq, support."""
    if mined.n_sequences == 0:
        return mined.sets.sparkSession.createDataFrame([], PATTERN_SCHEMA)
    one = mined.sets.select(F.array("itemset").alias("sequence"), F.lit(1).alias("sets"), "freq")
    two = two_step_rules(mined).select(
        F.array("antecedent", "consequent").alias("sequence"), F.lit(2).alias("sets"), F.col("freq_ab").alias("freq")
    )
    return one.unionByName(two).withColumn("support", F.col("freq") / F.lit(float(mined.n_sequences)))


def two_step_summary(mined: TwoStepPatterns) -> DataFrame:
    """Number of patterns and their least, median and largest support by number of sets and items.

    Classes are weighted by how many item sets of each size they hold.
    """
    def sizes(name: str, size: str, weight: str) -> DataFrame:
        return mined.sets.groupBy(name, F.size("itemset").alias(size)).agg(F.count(F.lit(1)).alias(weight))

    one = mined.sets.select(F.lit(1).alias("sets"), F.size("itemset").alias("items"), "freq", F.lit(1).cast("bigint").alias("_n"))
    two = mined.pairs.join(sizes("first_class", "_ka", "_na"), "first_class").join(
        sizes("last_class", "_kb", "_nb"), "last_class"
    ).select(
        F.lit(2).alias("sets"), (F.col("_ka") + F.col("_kb")).alias("items"), F.col("freq_ab").alias("freq"),
        (F.col("_na") * F.col("_nb")).alias("_n"),
    )
    counted = one.unionByName(two).groupBy("sets", "items", "freq").agg(F.sum("_n").alias("_n")).withColumn(
        "support", F.col("freq") / F.lit(float(mined.n_sequences))
    )
    return counted.groupBy("sets", "items").agg(
        F.sum("_n").alias("patterns"), F.min("support").alias("min_support"),
        F.percentile("support", 0.5, F.col("_n")).alias("median_support"), F.max("support").alias("max_support"),
    )


def _subsets(itemset: F.Column) -> F.Column:
    """All proper, non-empty subsets of a set of two or more items, one for each bit mask."""
    masks = F.sequence(F.lit(1).cast("bigint"), F.pow(F.lit(2), F.size(itemset)).cast("bigint") - 2)
    return F.transform(masks, lambda mask: F.filter(itemset, lambda _, i: F.getbit(mask, i) == 1))


def informative_rules(mined: TwoStepPatterns) -> DataFrame:
    """Rules for which no smaller antecedent gives the same consequent at least as confidently.

    Confidences are compared as exact count ratios.  An antecedent that shares
    its first class with a set of one item fewer loses against it for every
    consequent.  The few others are compared, per last class, with the classes
    of all their subsets; these are frequent too, so their number is bounded by
    that of the frequent item sets.
    """
    by_items = mined.sets.select(F.col("itemset").alias("_sub"), F.col("first_class").alias("_sub_class"))
    larger = mined.sets.where(F.size("itemset") > 1)
    one_fewer = larger.select(
        "set_id", "first_class", F.explode(F.transform("itemset", lambda x: F.array_remove(F.col("itemset"), x))).alias("_sub")
    )
    lost = one_fewer.join(by_items, "_sub").where(F.col("_sub_class") == F.col("first_class")).select("set_id")
    sets = cut_lineage(mined.sets.join(lost, "set_id", "left_anti"))
    rivals = sets.where(F.size("itemset") > 1).select(
        F.col("set_id").alias("a_id"), "first_class", F.explode(_subsets(F.col("itemset"))).alias("_sub")
    ).join(by_items, "_sub").select("a_id", "first_class", "_sub_class").distinct()
    rivals = cut_lineage(rivals)
    own = mined.pairs.select("first_class", "last_class", "freq_ab", "freq_a")
    other = mined.pairs.select(
        F.col("first_class").alias("_sub_class"), "last_class", F.col("freq_ab").alias("_ab"), F.col("freq_a").alias("_a")
    )
    beaten = rivals.select("first_class", "_sub_class").distinct().join(own, "first_class").join(
        other, ["_sub_class", "last_class"]
    ).where(F.col("_ab") * F.col("freq_a") >= F.col("freq_ab") * F.col("_a")).select("first_class", "_sub_class", "last_class")
    redundant = rivals.join(beaten, ["first_class", "_sub_class"]).select("a_id", "last_class").distinct()
    return _with_consequents(mined, _with_antecedents(mined, sets).join(redundant, ["a_id", "last_class"], "left_anti"))
