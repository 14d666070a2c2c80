"""Connected components of a graph that no machine could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes of ``links`` (columns a and b).

    Every round hangs the neighbours of a node under the smallest of them, first those above the node, then
    those below it, until nothing moves. The rounds grow with the logarithm of a component's size.
    """
    def hang(edges: DataFrame, upper: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))) if upper else edges
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        hung = both.join(least, "a")
        if upper:
            return hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        return hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))

    def tidy(edges: DataFrame) -> DataFrame:
        return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    edges, before = stored(tidy(links)), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if state == before:
            break
        before, edges = state, stored(tidy(hang(tidy(hang(edges, True)), False)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
