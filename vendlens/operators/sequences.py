"""Frequent item sets and sequential patterns over store baskets, and rule labels.

A basket is (sequence_id, event_id, items); a sequence is one store's baskets
in event order.  Support counts sequences, each once.

Item sets are grown level by level with vertical id-lists: the baskets that
hold a k-set are joined on (sequence_id, event_id) with the frequent items of
the same basket, so work is per basket and bounded by its size, never a join
of a store with itself over raw lines.

Sequential patterns <S1, ..., Sk> grow by one item set at a time.  Greedy
earliest matching is exact for subsequence containment, so a sequence holds
<P, S> exactly when the earliest event that completes P comes before its last
basket with S.  Spark deals the sequences to blocks and the patterns to chunks;
each task counts, for one chunk in one block, how many sequences hold every
extension, and the counts are added up over the blocks.  No row per sequence
and pattern is ever stored or moved.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from vendlens.operators.ranking import number_rows
from vendlens.runtime import cut_lineage

BASKET_SCHEMA = "sequence_id bigint, event_id int, size int, items array<bigint>"
PATTERN_SCHEMA = "sequence array<array<bigint>>, sets int, freq bigint, support double"


def min_count(n_sequences: int, min_support: float) -> int:
    """Smallest count whose support reaches ``min_support`` (guarding against rounding)."""
    return max(1, math.ceil(min_support * n_sequences - 1e-9))


def sequence_count(baskets: DataFrame) -> int:
    return baskets.select("sequence_id").distinct().count()


def frequent_itemset_occurrences(baskets: DataFrame, threshold: int, max_size: int | None = None) -> DataFrame:
    """(sequence_id, event_id, itemset) for every frequent item set held by a basket."""
    items = baskets.select("sequence_id", "event_id", F.explode(F.array_distinct("items")).alias("item"))
    freq_items = (
        items.groupBy("item").agg(F.count_distinct("sequence_id").alias("freq")).where(F.col("freq") >= threshold)
        .select("item")
    )
    occ = cut_lineage(items.join(freq_items, "item", "left_semi"))
    level = occ.select("sequence_id", "event_id", F.array(F.col("item")).alias("itemset"))
    levels = [level]
    size = 1
    while max_size is None or size < max_size:
        grown = (
            level.join(occ, ["sequence_id", "event_id"])
            .where(F.col("item") > F.element_at("itemset", -1))
            .select("sequence_id", "event_id", F.concat("itemset", F.array("item")).alias("itemset"))
        )
        frequent = (
            grown.groupBy("itemset").agg(F.count_distinct("sequence_id").alias("freq"))
            .where(F.col("freq") >= threshold).select("itemset")
        )
        level = cut_lineage(grown.join(frequent, "itemset", "left_semi"))
        if level.isEmpty():
            break
        levels.append(level)
        size += 1
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def fan_out_salts(left: DataFrame, right: DataFrame, target_pairs: int) -> DataFrame:
    """Per sequence, how many salt buckets split its left x right pairs into chunks of ``target_pairs``.

    A join on sequence_id emits, per sequence, (its left rows) x (its right
    rows); one store holding most baskets would put all of that in one task.
    """
    lc = left.groupBy("sequence_id").agg(F.count(F.lit(1)).alias("_l"))
    rc = right.groupBy("sequence_id").agg(F.count(F.lit(1)).alias("_r"))
    return lc.join(rc, "sequence_id").select(
        "sequence_id", F.greatest(F.lit(1), F.ceil(F.col("_l") * F.col("_r") / float(target_pairs))).cast("int").alias("_k")
    )


def salted_join(left: DataFrame, right: DataFrame, left_key: str, target_pairs: int) -> DataFrame:
    """Join on sequence_id with hot sequences split into salt buckets.

    Left rows go to one bucket by a hash of ``left_key``; right rows are
    copied into every bucket of their sequence.  The result is the plain join,
    spread over tasks in chunks of about ``target_pairs`` pairs.
    """
    salts = fan_out_salts(left, right, target_pairs)
    lft = left.join(salts, "sequence_id").withColumn("_salt", F.pmod(F.xxhash64(left_key), F.col("_k")).cast("int"))
    rgt = right.join(salts, "sequence_id").withColumn("_salt", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    return lft.drop("_k").join(rgt.drop("_k"), ["sequence_id", "_salt"]).drop("_salt")


# Largest dictionary of item sets or patterns shipped whole to every task.
BROADCAST_BYTES = 64_000_000


def broadcast_if_small(df: DataFrame, items: str = "itemset") -> DataFrame:
    """``df`` marked for broadcast when its measured size is within the bound, else left to a shuffle join.

    ``items`` is its array column; the rest of a row counts as 64 bytes.
    """
    cells = F.size(F.flatten(items)) + F.size(items) if isinstance(df.schema[items].dataType.elementType, ArrayType) else F.size(items)
    size = df.agg(F.sum(cells.cast("bigint") * 8 + 64)).first()[0]
    return F.broadcast(df) if (size or 0) <= BROADCAST_BYTES else df


def itemset_dictionary(occurrences: DataFrame) -> DataFrame:
    """Dense integer id for every frequent item set (bounded by the frequent-set count)."""
    return number_rows(occurrences.select("itemset").distinct(), ["itemset"], "set_id").select(
        "itemset", F.col("set_id").cast("int").alias("set_id")
    )


#: Cells of the table of next events that a task holds for a block of sequences.
BLOCK_CELLS = 16_000_000

#: Comparisons of a pattern's end with a sequence's last event that a task makes at once.
BATCH_CELLS = 4_000_000


def count_extensions(held: pd.DataFrame, patterns: pd.DataFrame, sets: int) -> pd.DataFrame:
    """How many sequences of a block hold each pattern followed by each item set: pat_id, set_id, freq.

    ``held`` has a row per sequence with its ``set_ids`` and, beside each, the event in ``events``;
    ``patterns`` has pat_id and the ``ids`` of its item sets, all of the same number.  Set ids are 1 to ``sets``.
    """
    found = pd.DataFrame({"pat_id": np.empty(0, np.int64), "set_id": np.empty(0, np.int32), "freq": np.empty(0, np.int64)})
    if held.empty or patterns.empty:
        return found
    # Events count as 1, 2, 3... in each sequence.
    places = np.concatenate([np.unique(e, return_inverse=True)[1] for e in held.events]) + 1
    which = np.concatenate(held.set_ids.to_list()) - 1
    n = len(held)
    sequence = np.repeat(np.arange(n), held.events.map(len))
    never = int(places.max()) + 1
    kind = np.int16 if never < 32_000 else np.int32
    following = np.full((sets, never + 2, n), never, kind)
    following[which, places, sequence] = places
    following = np.ascontiguousarray(np.minimum.accumulate(following[:, ::-1], axis=1)[:, ::-1])
    last = np.zeros((sets, n), kind)
    np.maximum.at(last, (which, sequence), places)
    patterns = patterns.sort_values("pat_id")
    ids = np.stack(patterns.ids.to_list()) - 1
    size = max(1, BATCH_CELLS // (sets * n))
    parts = [found]
    for start in range(0, len(ids), size):
        batch = ids[start:start + size]
        # Neighbours mostly differ in their last item set only, so what stands before it is matched once.
        parents, parent = np.unique(batch[:, :-1], axis=0, return_inverse=True)
        ends = np.zeros((len(parents), n), kind)
        for step in parents.T:
            ends = following[step[:, None], ends + 1, np.arange(n)]
        ends = following[batch[:, -1:], ends[parent.reshape(-1)] + 1, np.arange(n)]
        freq = np.bitwise_count(np.packbits(last > ends[:, None], axis=2)).sum(axis=2, dtype=np.int64)
        row, column = np.nonzero(freq)
        parts.append(pd.DataFrame({"pat_id": patterns.pat_id.to_numpy()[start + row], "set_id": (column + 1).astype(np.int32),
                                   "freq": freq[row, column]}))
    return pd.concat(parts)


def extension_counts(held: DataFrame, patterns: DataFrame, sets: int, target_pairs: int) -> DataFrame:
    """``count_extensions`` of all sequences: pat_id, set_id, freq.

    Each task gets one block of sequences and one chunk of patterns, with about ``target_pairs`` comparisons.
    """
    n, span = held.agg(F.count(F.lit(1)), F.max(F.size(F.array_distinct("events")))).first()
    n_patterns = patterns.count()
    blocks = max(1, min(n, math.ceil(n * sets * ((span or 0) + 3) / min(BLOCK_CELLS, target_pairs))))
    chunks = max(1, min(n_patterns, math.ceil(n_patterns * sets * n / blocks / target_pairs)))
    # The number of partitions is given, as the little data of a task says nothing about its work.
    tasks = min(blocks * chunks, 8 * held.sparkSession.sparkContext.defaultParallelism)
    left = held.select(F.pmod(F.xxhash64("sequence_id"), F.lit(blocks)).cast("int").alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "set_ids", "events")
    right = patterns.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                            F.expr(f"cast((pat_id - 1) * {chunks} div {max(1, n_patterns)} as int)").alias("chunk"), "pat_id", "ids")
    counted = left.repartition(tasks, "block", "chunk").groupBy("block", "chunk").cogroup(
        right.repartition(tasks, "block", "chunk").groupBy("block", "chunk")
    ).applyInPandas(lambda h, p: count_extensions(h, p, sets), "pat_id bigint, set_id int, freq bigint")
    return counted.groupBy("pat_id", "set_id").agg(F.sum("freq").alias("freq"))


def frequent_sequences(
    baskets: DataFrame,
    min_support: float,
    max_sets: int,
    n_sequences: int | None = None,
    target_pairs: int = 500_000_000,
    max_items: int | None = None,
) -> DataFrame:
    """Sequential patterns of at most ``max_sets`` item sets with support >= ``min_support``.

    ``max_items`` bounds the size of each item set; 1 gives paths of single items.

    Columns: sequence (array of ascending item sets), sets, freq, support.

    Item sets get dense integer ids and patterns get integer ids level by
    level, so counts only move and hash integers; a frequent pattern's item sets
    are attached by looking up its parent pattern and its last item set.
    """
    spark = baskets.sparkSession
    n = n_sequences if n_sequences is not None else sequence_count(baskets)
    if n == 0 or max_sets < 1:
        return spark.createDataFrame([], PATTERN_SCHEMA)
    threshold = min_count(n, min_support)
    occ_sets = cut_lineage(frequent_itemset_occurrences(baskets, threshold, max_items))
    ids = cut_lineage(itemset_dictionary(occ_sets))
    lookup = broadcast_if_small(ids)
    occ = occ_sets.join(lookup, "itemset").select("sequence_id", "event_id", "set_id")
    # Every frequent item set is a frequent one-set pattern; its pattern id is its set id.
    level = cut_lineage(
        occ.select("sequence_id", "set_id").distinct().groupBy("set_id").agg(F.count(F.lit(1)).alias("freq")).join(lookup, "set_id").select(
            F.col("set_id").cast("bigint").alias("pat_id"), F.array("set_id").alias("ids"),
            F.array("itemset").alias("sequence"), "freq"
        )
    )
    results = [level.select("sequence", "freq")]
    held = cut_lineage(
        occ.where("sequence_id is not null and event_id is not null")
        .groupBy("sequence_id").agg(F.collect_list(F.struct("set_id", "event_id")).alias("_held"))
        .select("sequence_id", F.col("_held.set_id").alias("set_ids"), F.col("_held.event_id").alias("events"))
    )
    n_sets = ids.count()
    for sets in range(2, max_sets + 1):
        counts = cut_lineage(extension_counts(held, level, n_sets, target_pairs).where(F.col("freq") >= threshold))
        if counts.isEmpty():
            break
        # The new pattern is its parent followed by the item set: two lookups, no regrouping of the result.
        parents = broadcast_if_small(
            level.select("pat_id", F.col("ids").alias("_ids"), F.col("sequence").alias("_parent")), "_parent")
        grown = counts.join(parents, "pat_id").join(lookup, "set_id").select(
            "pat_id", "set_id", F.concat("_ids", F.array("set_id")).alias("ids"),
            F.concat("_parent", F.array("itemset")).alias("sequence"), "freq"
        )
        if sets == max_sets:
            results.append(grown.select("sequence", "freq"))
            break
        level = cut_lineage(number_rows(grown, ["pat_id", "set_id"], "new_id").select(
            F.col("new_id").alias("pat_id"), "ids", "sequence", "freq"))
        results.append(level.select("sequence", "freq"))
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select(
        "sequence", F.size("sequence").cast("int").alias("sets"), F.col("freq").cast("bigint").alias("freq"),
        (F.col("freq") / F.lit(float(n))).alias("support"),
    )


#: What stands between the two sides of a rule label.
BETWEEN_SIDES = " => "


def side_label(itemset: F.Column) -> F.Column:
    """Text of one side of a rule, such as <{1,6}>."""
    return F.concat(F.lit("<{"), F.array_join(itemset, ","), F.lit("}>"))


def parse_side(text: F.Column) -> F.Column:
    """The ascending ids of one side of a rule label; spaces around ids and braces are ignored, other text gives null."""
    body = F.regexp_extract(text, r"^\s*<\s*\{([^}]*)\}\s*>\s*$", 1)
    ids = F.transform(F.filter(F.transform(F.split(body, ","), lambda s: F.trim(s)), lambda s: s != ""), lambda s: s.try_cast("bigint"))
    return F.when(body != "", F.array_sort(ids))


def parse_rule_labels(labelled: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``labelled`` with antecedent and consequent, the two sides of its column label.

    Many rules share a side, so each distinct one is parsed once and looked up by its text.  A caller that knows the
    distinct sides gives them as ``texts`` (column text), which saves a pass over the labels.
    """
    arrow = F.instr("label", BETWEEN_SIDES.strip())
    sides = {
        "antecedent": F.when(arrow > 0, F.substring(F.col("label"), F.lit(1), arrow - 1)),
        "consequent": F.when(arrow > 0, F.substring(F.col("label"), arrow + len(BETWEEN_SIDES.strip()), F.length("label"))),
    }
    if texts is None:
        texts = labelled.select(F.explode(F.array(*sides.values())).alias("text")).distinct()
    parsed = cut_lineage(texts.where(F.col("text").isNotNull()).select("text", parse_side(F.col("text")).alias("ids")))
    out = labelled.select("*", *[text.alias(f"_{side}") for side, text in sides.items()])
    for side in sides:
        names = parsed.select(F.col("text").alias(f"_{side}"), F.col("ids").alias(side))
        out = out.join(broadcast_if_small(names, side), f"_{side}", "left")
    return out.drop(*[f"_{side}" for side in sides])
