"""Connected components of an undirected graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelscope.llm.storage import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest."""
    both = edges.union(edges.select("b", "a"))
    low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (both.join(low, "a").where("b > a")
            .select(F.col("low").alias("a"), "b").where("a < b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every smaller neighbour of a node, and itself, to the smallest."""
    low = edges.groupBy("b").agg(F.min("a").alias("low"))
    return (edges.join(low, "b")
            .select(F.explode(F.array("a", "b")).alias("b"), F.col("low").alias("a"))
            .select("a", "b").where("a < b").distinct())


def components(edges: DataFrame) -> DataFrame:
    """The smallest node each node can reach: ``(id, component_id)``.

    ``edges`` has columns ``a`` < ``b``.  Nodes that are the smallest of
    their component, or have no edge, are left out.  Alternates two star
    steps until nothing changes, about as many times as the logarithm of
    the node count; each result is stored, so lineage stays short.
    """
    mark = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("b"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
        mark = now
