"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a and b); component is one of its nodes.

    Each round maps every node to the smallest node it touches and keeps the
    edges that still join different nodes, so a component shrinks to one node.
    With nodes named by hashes the number of rounds grows with the logarithm of
    a component's length.  Minima are combined before the shuffle, so a node
    with very many edges costs no more than others.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct())
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rounds = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = stored(
            both.groupBy("a").agg(F.min("b").alias("b"))
            .select(F.col("a").alias("node"), F.least("a", "b").alias("component"))
        )
        rounds.append(step)
        left = step.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        right = step.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        edges = stored(
            edges.join(left, "a").join(right, "b").where("ca <> cb")
            .select(F.col("ca").alias("a"), F.col("cb").alias("b")).distinct()
        )
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("node").alias("component"), F.col("component").alias("_last"))
        found = rounds.pop().join(later, "component", "left").select(
            "node", F.coalesce("_last", "component").alias("component"))
    return found
