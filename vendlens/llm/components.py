"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendlens.runtime import cut_lineage


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest neighbour (low) of each node (node) that has smaller ones."""
    return cut_lineage(links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("low")))


def _lift_larger(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to its smallest neighbour, if that is smaller than the node."""
    # `a` may be a hub with very many links; both sides are plain tables, so Spark can split it.
    return (links.join(_smallest(links), F.col("a") == F.col("node"), "left")
            .select(F.coalesce("low", "a").alias("a"), "b").distinct())


def _lift_smaller(links: DataFrame) -> DataFrame:
    """Link the other smaller neighbours of each node, and the node, to its smallest neighbour."""
    lowest = _smallest(links)
    return (links.join(lowest, F.col("b") == F.col("node")).where("low < a")
            .select(F.col("low").alias("a"), F.col("a").alias("b"))
            .unionByName(lowest.select(F.col("low").alias("a"), F.col("node").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each pass moves links towards the smallest node of a neighbourhood, first
    those of larger neighbours, then those of smaller ones, and never adds links.
    A pass that changes nothing leaves every node linked to the smallest one of
    its component only.  Self-links, repeated links and their direction don't
    matter; nulls must be left out.
    """
    loops = edges.where("a = b").select(F.col("a").alias("node")).distinct()
    links = cut_lineage(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .distinct())
    summary = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == summary:
            break
        summary, links = now, cut_lineage(_lift_smaller(cut_lineage(_lift_larger(links))))
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    roots = links.select(F.col("a").alias("node")).unionByName(loops).distinct()
    alone = roots.join(members.select("node"), "node", "left_anti").select("node", F.col("node").alias("component"))
    return members.unionByName(alone)
