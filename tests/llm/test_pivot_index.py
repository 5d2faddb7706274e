"""Embedding duplicates against a comparison of every two vectors."""

import numpy as np

from tests.conftest import data_dir
from vendlens.llm.pivot_index import embedding_duplicates, near_duplicate_vectors


def expected(rows, threshold=0.98):
    usable = {i: np.array(v, float) for i, v, label in rows
              if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {i: label for i, _, label in rows}
    links, component = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}
    for a, x in usable.items():
        for b, y in usable.items():
            if a < b and labels[a] == labels[b] and len(x) == len(y) and (
                    x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold):
                links[a] += 1
                links[b] += 1
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    return {i: (links[i], component[i]) for i in links}


def test_matches_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(15):
        centre = rng.normal(size=8)
        rows += [(centre + rng.normal(scale=s, size=8)).tolist() for s in (0, 0, 0.02, 0.05, 0.1, 0.2)]
    rows = [(i, v, i % 2) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [1.0] * 8, [2.0] * 8]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)] + [(2000, [1.0] * 8, None), (2001, [1.0] * 8, None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(df).collect()}
    assert got == expected(rows)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_finds_nine_of_ten_links_on_tables(spark):
    source = data_dir("sf0.01")
    rows = [tuple(r) for r in spark.read.parquet(f"{source}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    want = expected(rows)
    got = {r.vec_id: r.n_links for r in embedding_duplicates(spark, source).collect()}
    assert all(got[i] <= n for i, (n, _) in want.items())
    assert sum(got.values()) >= 0.9 * sum(n for n, _ in want.values())
