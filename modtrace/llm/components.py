"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import work_table


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``.

    The component is named by its smallest node.  Large-star and small-star steps take
    turns: each hangs a node's neighbours on the smallest of them, until every
    component is one star.  That takes a number of rounds that grows with the logarithm of
    the links, and each round's links are a table of their own.
    """
    edges = (links.where("a != b").select(F.greatest("a", "b").alias("high"),
                                          F.least("a", "b").alias("low")).distinct())
    seen = None
    while True:
        edges = work_table(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == seen:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct())
        seen = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node around it."""
    around = edges.union(edges.select("low", "high")).toDF("node", "next")
    least = around.groupBy("node").agg(F.min("next").alias("least"))
    return (around.where("next > node").join(least, "node")
            .select(F.col("next").alias("high"), F.least("least", "node").alias("low")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and all its smaller neighbours on the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low != least").select("low", "least")
    return least.union(moved).toDF("high", "low").distinct()
