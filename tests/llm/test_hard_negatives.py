"""Hard negatives against a search of all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vendlens.llm import hard_negatives
from vendlens.llm.hard_negatives import inner_products, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, id string"


def expected(rows, positives=5, negatives=5, percent=80, every=10):
    """All results for anchors whose id is a multiple of ``every``."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, _ in rows
              if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for anchor, vector, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, v)), i, other) for i, v, other in usable if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            close = [s for s in scored if s[2] != label and percent * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            found |= {(anchor, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(close)}
    return found


def random_rows(n, labels, seed):
    """Vectors around a few centres, with copies, so that scores tie; every label holds some of each."""
    rng = random.Random(seed)
    centres = [[rng.uniform(-1, 1) for _ in range(6)] for _ in range(4)]
    return [(i, [c + rng.choice([0, 0, 0.05, -0.1]) for c in rng.choice(centres)], rng.randrange(labels), "x")
            for i in range(n)]


@pytest.mark.parametrize("labels", [1, 2, 40])
def test_equals_the_search_of_all_pairs(spark, labels):
    rows = random_rows(400, labels, labels)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), lambda i: i % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(expected(rows))


def test_anchors_in_several_blocks_give_the_same_rows(spark, monkeypatch):
    rows = random_rows(200, 3, 9)
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 8 * 6 * 7)
    monkeypatch.setattr(hard_negatives, "CELLS", 50)
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected(rows)


def test_odd_vectors_take_no_part_and_short_ones_are_filled_up(spark):
    rows = [(0, [1.0, 0.5], 1, "x"), (1, [1.0, 0.5], 1, "x"), (2, [0.9, 0.5], 2, "x"), (3, [1.0], 2, "x"), (4, None, 2, "x"),
            (5, [1.0, None], 2, "x"), (6, [1.0, float("nan")], 2, "x"), (7, [float("inf"), 0.0], 2, "x"),
            (8, [1.0, 0.5], None, "x"), (9, [], 2, "x")]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), lambda i: i % 10 == 0).collect()
    a, b, c = 256 * 256 + 128 * 128, 230 * 256 + 128 * 128, 256 * 256
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 1, 2, a, b), (0, 1, 2, 3, a, c)]
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), lambda i: i % 10 == 0).count() == 0


def test_products_are_exact_at_every_size():
    rng = np.random.default_rng(3)
    for low, high in ((0, 2), (-300, 300), (-9, -3), (-10**6, 10**6), (-10**8, 10**8), (2**30, 2**31)):
        a, r = rng.integers(low, high, (7, 5)), rng.integers(low, high, (11, 5))
        exact = [[min(sum(int(x) * int(y) for x, y in zip(u, v)), 2**63 - 1) for v in r] for u in a]
        assert inner_products(a.astype(float), r.astype(float)).tolist() == exact
