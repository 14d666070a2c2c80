"""The stage network: stages linked by completed rides.

Rides are reduced to one weighted edge per ordered stage pair before any
graph round, so the graph jobs work on the network's size, not the ride count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareway.operators import graph
from fareway.plans.analytics import completed_rides
from fareway.plans.marts import valid_boardings


def ride_edges(boardings: DataFrame) -> DataFrame:
    """``src, dst, weight``: rides between each ordered pair of stages (self-rides included)."""
    return (completed_rides(boardings)
            .groupBy(F.col("onboard_stage_id").alias("src"), F.col("alight_stage_id").alias("dst"))
            .agg(F.count(F.lit(1)).alias("weight")))


def stages(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("id"))
            .unionByName(edges.select(F.col("dst").alias("id"))).distinct())


def stage_connected_components(boardings: DataFrame) -> DataFrame:
    """Each stage with the least stage id of its component and the component's size."""
    edges = ride_edges(boardings).checkpoint()
    labels = graph.component_sizes(graph.connected_components(stages(edges), edges))
    return labels.select(F.col("id").alias("stage_id"), F.col("label").alias("component_id"), "component_size")


def stage_rank(boardings: DataFrame) -> DataFrame:
    """Random-walk importance of each stage over rides between different stages."""
    edges = ride_edges(boardings).checkpoint()
    nodes = stages(edges)
    moves = edges.where(F.col("src") != F.col("dst"))
    ranks = graph.pagerank(nodes, moves)
    out = moves.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("out_rides"))
    return (ranks.join(out, "id", "left")
            .select(F.col("id").alias("stage_id"), "rank",
                    F.coalesce("out_rides", F.lit(0)).cast("bigint").alias("out_rides")))


def busiest_boarding_stage(boardings: DataFrame) -> DataFrame:
    """The stage with the most valid boardings (ties to the least id), as a one-row ``id``."""
    counts = (valid_boardings(boardings).where(F.col("onboard_stage_id").isNotNull())
              .groupBy("onboard_stage_id").agg(F.count(F.lit(1)).alias("n")))
    return counts.orderBy(F.desc("n"), F.asc("onboard_stage_id")).limit(1).select(
        F.col("onboard_stage_id").alias("id"))


def stage_hops_from_terminal(boardings: DataFrame) -> DataFrame:
    """Fewest ride legs from the busiest boarding stage to every stage reachable from it."""
    edges = ride_edges(boardings).checkpoint()
    source = busiest_boarding_stage(boardings).checkpoint()
    hops = graph.shortest_hops(source, edges)
    return hops.select(F.col("id").alias("stage_id"), F.col("source").alias("source_stage_id"),
                       F.col("hops").cast("int").alias("hops"))
