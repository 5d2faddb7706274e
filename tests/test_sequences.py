"""Sequence mining, rules and pruning against brute-force Python versions on small hand-made baskets."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from vendlens.operators import sequences as seq
from vendlens.operators import two_step

SCHEMA = "sequence_id bigint, event_id int, size int, items array<bigint>"


def brute_patterns(baskets, min_support, max_sets):
    """All patterns of up to max_sets item sets held by at least min_support of the sequences."""
    stores = {}
    for sid, eid, _, items in baskets:
        stores.setdefault(sid, []).append((eid, frozenset(items)))
    for s in stores.values():
        s.sort()
    n = len(stores)
    threshold = max(1, math.ceil(min_support * n - 1e-9))
    universe = sorted({i for _, _, _, items in baskets for i in items})
    all_sets = [frozenset(c) for k in range(1, len(universe) + 1) for c in itertools.combinations(universe, k)]

    def holds(bs, pattern):
        pos = 0
        for st in pattern:
            while pos < len(bs) and not st <= bs[pos][1]:
                pos += 1
            if pos == len(bs):
                return False
            pos += 1
        return True

    freq = {}
    frontier = [()]
    for _ in range(max_sets):
        nxt = []
        for prefix in frontier:
            for st in all_sets:
                p = prefix + (st,)
                c = sum(holds(bs, p) for bs in stores.values())
                if c >= threshold:
                    freq[p] = c
                    nxt.append(p)
        frontier = nxt
    return {tuple(tuple(sorted(s)) for s in p): c for p, c in freq.items()}, n


def spark_patterns(df):
    return {tuple(tuple(s) for s in r.sequence): r.freq for r in df.collect()}


def random_baskets(seed, stores=7, items=5):
    rng = random.Random(seed)
    rows = []
    for sid in range(1, stores + 1):
        for eid in sorted(rng.sample(range(1, 9), rng.randint(1, 4))):
            basket = sorted(rng.sample(range(1, items + 1), rng.randint(1, 3)))
            rows.append((sid, eid, len(basket), basket))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_two_step_patterns_match_brute_force(spark, seed):
    rows = random_baskets(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    expected, n = brute_patterns(rows, 0.3, 2)
    assert spark_patterns(seq.frequent_sequences(df, 0.3, 2)) == expected
    mined = two_step.mine_two_steps(df, 0.3)
    assert spark_patterns(two_step.two_step_patterns(mined)) == expected
    groups = {}
    for pattern, freq in expected.items():
        groups.setdefault((len(pattern), sum(map(len, pattern))), []).append(freq / n)
    summary = {(r.sets, r["items"]): (r.patterns, r.min_support, r.median_support, r.max_support)
               for r in two_step.two_step_summary(mined).collect()}
    assert summary.keys() == groups.keys()
    for key, supports in groups.items():
        assert summary[key] == pytest.approx((len(supports), min(supports), statistics.median(supports), max(supports)))


def test_longer_patterns_match_brute_force(spark):
    rows = random_baskets(5, stores=6, items=4)
    df = spark.createDataFrame(rows, SCHEMA)
    expected, _ = brute_patterns(rows, 0.5, 3)
    assert spark_patterns(seq.frequent_sequences(df, 0.5, 3)) == expected


def test_paths_of_single_items_match_brute_force(spark):
    rows = random_baskets(6, stores=6, items=4)
    expected, _ = brute_patterns(rows, 0.3, 3)
    singles = {p: c for p, c in expected.items() if all(len(s) == 1 for s in p)}
    assert spark_patterns(seq.frequent_sequences(spark.createDataFrame(rows, SCHEMA), 0.3, 3, max_items=1)) == singles


def test_paths_store_no_row_per_store_and_path(spark, monkeypatch):
    """Forty stores take six products one after the other, so each holds every path."""
    stored = []

    def count_rows(df):
        stored.append(df.count())
        return df

    monkeypatch.setattr(seq, "cut_lineage", count_rows)
    rows = [(store, event, 1, [event]) for store in range(40) for event in range(1, 7)]
    found = seq.frequent_sequences(spark.createDataFrame(rows, SCHEMA), 0.5, 4, max_items=1)
    assert found.count() == 6 + 15 + 20 + 15 and {r.freq for r in found.select("freq").collect()} == {40}
    assert max(stored) == len(rows)


def test_salted_join_gives_the_plain_join(spark):
    rows = random_baskets(9)
    df = spark.createDataFrame(rows, SCHEMA)
    plain = spark_patterns(seq.frequent_sequences(df, 0.3, 2, target_pairs=10**9))
    salted = spark_patterns(seq.frequent_sequences(df, 0.3, 2, target_pairs=2))
    assert plain == salted


def test_support_never_exceeds_sub_patterns(spark):
    rows = random_baskets(11)
    pats = spark_patterns(seq.frequent_sequences(spark.createDataFrame(rows, SCHEMA), 0.2, 2))
    for p, f in pats.items():
        if len(p) == 2:
            assert f <= pats[(p[0],)] and f <= pats[(p[1],)]


def rules_and_pruning(spark, rows):
    mined = two_step.mine_two_steps(spark.createDataFrame(rows, SCHEMA), 0.1)
    return two_step.two_step_rules(mined), two_step.informative_rules(mined)


def test_rules_and_pruning_on_worked_example(spark):
    # Store 1 buys {1,2} then {3}; store 2 {1} then {3}; store 3 {3} then {1}; store 4 {1,3} once.
    rows = [(1, 1, 2, [1, 2]), (1, 2, 1, [3]), (2, 1, 1, [1]), (2, 2, 1, [3]),
            (3, 1, 1, [3]), (3, 2, 1, [1]), (4, 1, 2, [1, 3])]
    rules, pruned = rules_and_pruning(spark, rows)
    r = {(tuple(x.antecedent), tuple(x.consequent)): x for x in rules.collect()}
    one_three = r[((1,), (3,))]
    assert (one_three.support, one_three.confidence, one_three.lift) == pytest.approx((0.5, 0.5, 0.5))
    assert r[((1, 2), (3,))].support == pytest.approx(0.25) and r[((1, 2), (3,))].confidence == pytest.approx(1.0)
    kept = {(tuple(x.antecedent), tuple(x.consequent)) for x in pruned.collect()}
    assert ((2,), (3,)) in kept and ((1, 2), (3,)) not in kept


@pytest.mark.parametrize("seed", [3, 4])
def test_pruning_matches_pairwise_definition(spark, seed):
    rows = random_baskets(seed, stores=8, items=5)
    rules, pruned = rules_and_pruning(spark, rows)
    all_rules = [(frozenset(x.antecedent), frozenset(x.consequent), x.freq_ab, x.freq_a) for x in rules.collect()]
    expected = set()
    for a, b, fab, fa in all_rules:
        redundant = any(
            b2 == b and a2 < a and Fraction(fab2, fa2) >= Fraction(fab, fa) for a2, b2, fab2, fa2 in all_rules
        )
        if not redundant:
            expected.add((tuple(sorted(a)), tuple(sorted(b))))
    got = {(tuple(x.antecedent), tuple(x.consequent)) for x in pruned.collect()}
    assert got == expected


def test_no_baskets_give_no_patterns(spark):
    mined = two_step.mine_two_steps(spark.createDataFrame([], SCHEMA), 0.1)
    for result in (two_step.two_step_patterns, two_step.two_step_rules, two_step.informative_rules, two_step.two_step_summary):
        assert result(mined).count() == 0


def test_rule_labels_round_trip(spark):
    df = spark.createDataFrame([([1, 6], [9]), ([12], [3, 139])], "a array<bigint>, c array<bigint>")
    labelled = df.select(F.concat(seq.side_label(df.a), F.lit(seq.BETWEEN_SIDES), seq.side_label(df.c)).alias("label"))
    assert [r.label for r in labelled.collect()] == ["<{1,6}> => <{9}>", "<{12}> => <{3,139}>"]
    back = seq.parse_rule_labels(labelled).collect()
    assert sorted((r.antecedent, r.consequent) for r in back) == [([1, 6], [9]), ([12], [3, 139])]


def test_rule_labels_with_spaces_repeats_and_other_text(spark):
    labels = [" < { 6 , 1 } > => < { 9 } > ", "<{1}>=><{9}>", "<{1}>=><{9}>", "<{1}>", "other => <{2}>", None]
    got = seq.parse_rule_labels(spark.createDataFrame([(x, i) for i, x in enumerate(labels)], "label string, n int")).collect()
    assert [(r.antecedent, r.consequent) for r in sorted(got, key=lambda r: r.n)] == [
        ([1, 6], [9]), ([1], [9]), ([1], [9]), (None, None), (None, [2]), (None, None)]
