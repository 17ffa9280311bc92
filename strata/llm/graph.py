"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    lowest = both.groupBy("a").agg(F.min("b").alias("lowest"))
    joined = both.join(lowest, "a").withColumn("lowest", F.least("lowest", "a"))
    if larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("lowest").alias("b")).distinct()
    own = lowest.where(F.col("lowest") < F.col("a")).select("a", F.col("lowest").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("lowest").alias("b")).where("a > b").unionByName(own).distinct()


def components(edges: DataFrame) -> DataFrame:
    """`a`, `b` for every node `a` that isn't the smallest of its component, whose smallest node is `b`.

    Edges are rows of two ids `a` and `b`, in any direction; repeated edges and loops do no harm.
    Each round replaces the edges by fewer steps to smaller nodes, until all point to the smallest;
    rounds grow with the logarithm of the longest path. Nodes with very many neighbours are summed
    up before they are shuffled. Every round is checkpointed.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        edges = _star(_star(edges, True), False).checkpoint()
