"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import concluded, staged


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the node's smallest neighbour (or on the node itself)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _nearest(both).select("u", F.least("u", "low").alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang every smaller neighbour of a node, and the node, on the smallest of them."""
    low = _nearest(edges)
    moved = edges.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()


def _state(edges: DataFrame) -> tuple:
    mark = F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31))
    return tuple(edges.agg(F.count("*"), F.sum(mark)).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that a link ``(a, b)`` touches.

    The component is its smallest node. Nodes are long integers; null ends and
    links of a node to itself are ignored. Each round joins the edges with the
    smallest neighbour of each node, which Spark combines before the shuffle,
    so a node with very many links needs no task of its own.
    """
    return concluded(lambda: _components(links), "component-of-node")


def _components(links: DataFrame) -> DataFrame:
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = staged(ordered.distinct(), "components")
    state = _state(edges)
    while True:
        edges = staged(_small_star(_large_star(edges)), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    tips = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return tips.union(edges.select("v", "v").distinct())
