"""Near-duplicate embeddings by a pivot-permutation index.

A vector is described by its nearest reference points (pivots), nearest first.
Close vectors have nearly the same neighbourhood of pivots, so candidates are
vectors of one label that share at least two of their nearest pivots; they are
retrieved through inverted lists, one per pair of pivots.  Candidates are then
compared exactly.  The reference points are a bounded sample; every vector is
indexed and compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vendlens.llm.components import connected_components
from vendlens.llm.words import read_table
from vendlens.runtime import cut_lineage

#: Reference points, drawn from the distinct vectors in the order of a hash.
PIVOTS = 64
#: Nearest pivots that describe a vector.
NEAREST = 7
#: Vectors of one inverted list that are compared in one task; longer lists are compared block by block.
BLOCK = 2_000

LISTS = ("cast(array() as array<bigint>) as near", "cast(array() as array<bigint>) as lists")


def distinct_vectors(df: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """Usable vectors without repeats: label, vector, node (smallest id) and how many ids hold it.

    Vectors that are null, zero or hold null or non-finite components are left out, as are null labels.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.where(F.col(label_col).isNotNull() & finite & F.exists(vector_col, lambda x: x != 0))
        .groupBy(F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
        .agg(F.min(id_col).alias("node"), F.count("*").alias("copies"))
    )


def _units(vectors: pd.Series) -> np.ndarray:
    """Vectors scaled to length 1; scaled by the largest component first, so that no square overflows."""
    stacked = np.stack(vectors.to_numpy())
    stacked = stacked / np.abs(stacked).max(axis=1, keepdims=True)
    return stacked / np.linalg.norm(stacked, axis=1, keepdims=True)


def index_vectors(vectors: DataFrame, pivots: int = PIVOTS, nearest: int = NEAREST) -> DataFrame:
    """``vectors`` with ``near``, the nearest pivots in that order, and ``lists``, the inverted lists they are in.

    There is a list for each pair of pivots; a vector whose length no pivot has is in list 0.
    """
    sample = vectors.select("vector").orderBy(F.xxhash64("vector")).limit(pivots).toPandas()
    if sample.empty:
        return vectors.selectExpr("*", *LISTS)
    points = [_units(group.vector) for _, group in sample.groupby(sample.vector.map(len))]
    by_size = {p.shape[1]: p for p in points}

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, group in frame.groupby(frame.vector.map(len)):
                if size in by_size:
                    order = np.argsort(-(_units(group.vector) @ by_size[size].T), axis=1, kind="stable")[:, :nearest]
                else:
                    order = np.zeros((len(group), 1), int)
                yield group.assign(near=list(order), lists=[
                    [a * 65_536 + b for a, b in itertools.combinations(sorted(near), 2)] or [0]
                    for near in order.tolist()])

    return vectors.mapInPandas(run, vectors.selectExpr("*", *LISTS).schema)


def _counts_here(key: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which pairs of rows of pivots have ``key`` as the list of the two lowest pivots that they share.

    Vectors meet in every list that they share; their link counts in this one.
    """
    shared = np.sort(np.where((left[:, :, None] == right[:, None, :]).any(2), left, 65_535), axis=1)
    return shared[:, 0] * 65_536 + shared[:, 1] == key if left.shape[1] > 1 else np.full(len(left), key == 0)


def _links(key: int, left: pd.DataFrame, right: pd.DataFrame, same: bool, threshold: float) -> list[tuple]:
    """Links between two blocks of an inverted list, as sums per vector and a forest that joins them."""
    a, b = _units(left.vector), _units(right.vector)
    pivots = np.stack(left.near.to_numpy()), np.stack(right.near.to_numpy())
    nodes, copies = (left.node.to_numpy(), right.node.to_numpy()), (left.copies.to_numpy(), right.copies.to_numpy())
    rows, cols = np.nonzero(a @ b.T >= threshold - 1e-9)
    if same:
        rows, cols = rows[rows < cols], cols[rows < cols]
    sums: dict[int, int] = {}
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for start in range(0, len(rows), 100_000):
        i, j = rows[start:start + 100_000], cols[start:start + 100_000]
        close = (np.einsum("ij,ij->i", a[i], b[j]) >= threshold) & _counts_here(key, pivots[0][i], pivots[1][j])
        i, j = i[close], j[close]
        for x, y, more_x, more_y in zip(nodes[0][i].tolist(), nodes[1][j].tolist(),
                                        copies[1][j].tolist(), copies[0][i].tolist()):
            sums[x] = sums.get(x, 0) + more_x
            sums[y] = sums.get(y, 0) + more_y
            low, high = sorted((root(x), root(y)))
            parent[high] = low
    return [(x, n, root(x)) for x, n in sums.items()]


def linked_vectors(indexed: DataFrame, threshold: float) -> DataFrame:
    """(node, n, other): links of a vector found in one task, and a vector that it is connected with there."""
    listed = indexed.select("*", F.explode("lists").alias("key"))
    sizes = listed.groupBy("label", "key").agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    # Every two blocks of a list meet in one task.
    placed = (
        listed.join(cut_lineage(sizes), ["label", "key"]).withColumn("blocks", blocks).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
        .select("label", "key", "low", "high", "own", "node", "copies", "vector", "near")
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        key, low, high = frame.key.iat[0], frame.low.iat[0], frame.high.iat[0]
        found = []
        for _, group in frame.groupby(frame.vector.map(len)):
            left = group[group.own == low]
            right = left if low == high else group[group.own == high]
            if len(left) and len(right):
                found += _links(key, left, right, low == high, threshold)
        return pd.DataFrame(found, columns=["node", "n", "other"])

    return placed.groupBy("label", "key", "low", "high").applyInPandas(compare, "node long, n long, other long")


def near_duplicate_vectors(df: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", threshold: float = 0.98, pivots: int = PIVOTS,
                           nearest: int = NEAREST) -> DataFrame:
    """Every row's id with ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label link at a cosine of ``threshold`` or more.  A component
    is named by its smallest id, which is the one kept.  Unusable vectors (see
    ``distinct_vectors``) and null labels have no links and stay on their own.
    """
    indexed = cut_lineage(index_vectors(distinct_vectors(df, id_col, vector_col, label_col), pivots, nearest))
    links = cut_lineage(linked_vectors(indexed, threshold))
    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    classes = cut_lineage(
        indexed.select("label", "vector", "node", "copies").join(counts, "node", "left").join(components, "node", "left")
        .where("copies > 1 or n is not null")
        .select("label", F.xxhash64("vector").alias("digest"), "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "node").alias("component")))
    rows = df.select(F.col(id_col).alias("id"), F.col(label_col).alias("own_label"),
                     F.col(vector_col).cast("array<double>").alias("own"))
    matched = rows.join(classes, (F.col("own_label") == F.col("label")) & (F.xxhash64("own") == F.col("digest"))
                        & (F.col("own") == F.col("vector")), "left")
    component = F.coalesce("component", "id")
    return matched.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
