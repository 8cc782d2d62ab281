"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from covisit.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Returns ``(node, component)`` for all nodes except those that are their own
    component's smallest node. Each pass links neighbours to the smallest
    member of their neighbourhood, first the larger ones, then the smaller ones
    (the alternating star algorithm), so the number of passes grows with the
    logarithm of the longest chain. Only minima are aggregated, never lists of
    neighbours, so a node with millions of edges is no problem. Self edges and
    repeated edges are ignored; an empty edge list gives an empty result.
    """
    stars = stored(edges.where("a != b").select(F.greatest("a", "b").alias("node"),
                                                F.least("a", "b").alias("component"))
                   .distinct(), "edges")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first()
        if state == seen:
            return stars
        seen = state
        stars = stored(_small_star(_large_star(stars)), "stars")


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.union(stars.select("component", "node"))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (both.where("component > node").join(least, "node")
            .select(F.col("component").alias("node"), F.least("least", "node").alias("component"))
            .distinct())


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("node").agg(F.min("component").alias("least"))
    moved = (stars.join(least, "node").where("component != least")
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.union(least.select("node", "least")).distinct()
