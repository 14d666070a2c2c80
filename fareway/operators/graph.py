"""Iterative graph algorithms over edge DataFrames.

Each round is a join of the current vertex state with the edge list followed
by a grouped aggregate, so work is spread over the cluster by vertex.  Vertex
state is checkpointed to the session's shared checkpoint folder after every
round, which cuts the lineage and lets a lost executor be recovered from the
last round instead of from the start.  Only one scalar per round (whether
anything changed, or by how much) reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of every edge ``(src, dst)`` between distinct vertices, deduplicated."""
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Label every vertex (column ``id``) with the least id in its connected component.

    ``edges`` (``src``, ``dst``) are treated as undirected.  Min-label
    propagation: each round every vertex takes the least label among itself
    and its neighbours; it stops when a round changes no label.
    """
    links = undirected(edges).checkpoint()
    labels = vertices.select("id", F.col("id").alias("label")).distinct().checkpoint()
    for _ in range(max_rounds):
        offered = links.join(labels, links["src"] == labels["id"]).select(F.col("dst").alias("id"), "label")
        best = labels.unionByName(offered).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        moved = best.join(labels.withColumnRenamed("label", "_old"), "id").where(F.col("label") < F.col("_old"))
        labels = best
        if moved.isEmpty():
            return labels
    raise RuntimeError(f"labels still move after {max_rounds} rounds")


def component_sizes(labels: DataFrame) -> DataFrame:
    """``labels`` with the number of vertices sharing each label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label")


def pagerank(vertices: DataFrame, edges: DataFrame, damping: float = DAMPING,
             tolerance: float = 1e-12, max_rounds: int = 2000, rounds_per_checkpoint: int = 10) -> DataFrame:
    """Stationary random-walk rank of every vertex of a weighted directed graph.

    ``vertices`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight``.  A
    walker follows an edge with probability proportional to its weight, and
    jumps to a uniformly random vertex with probability ``1 - damping`` or
    whenever it stands on a vertex without outgoing edges.

    The mass of dangling vertices is routed through one extra sink vertex
    (id NULL) whose edges lead to every vertex with probability ``1/N``: that
    adds N edges rather than N per dangling vertex and has the same fixed
    point.  Each round is one join and one aggregation; several rounds are
    chained per checkpoint, and the run stops once the total change over those
    rounds is below ``tolerance``.
    """
    spark = vertices.sparkSession
    ids = vertices.select("id").distinct().checkpoint()
    n = ids.count()
    sink = F.lit(None).cast("string")
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    moves = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    dangling = (ids.join(out.withColumnRenamed("src", "id"), "id", "left_anti")
                .select(F.col("id").alias("src"), sink.alias("dst"), F.lit(1.0).alias("p")))
    spread = ids.select(sink.alias("src"), F.col("id").alias("dst"), F.lit(1.0 / n).alias("p"))
    walk = moves.unionByName(dangling).unionByName(spread).checkpoint()
    sink_row = spark.createDataFrame([(None, 0.0)], "id string, rank double")
    teleport = (ids.select(F.col("id").alias("dst"), F.lit((1.0 - damping) / n).alias("share"))
                .unionByName(sink_row.select(F.col("id").alias("dst"), F.col("rank").alias("share")))
                .checkpoint())
    ranks = ids.select("id", F.lit(1.0 / n).alias("rank")).unionByName(sink_row).checkpoint()
    rounds = 0
    while rounds < max_rounds:
        start = ranks
        for _ in range(rounds_per_checkpoint):
            step = walk.join(ranks, walk["src"].eqNullSafe(ranks["id"]))
            factor = F.when(F.col("dst").isNull(), F.lit(1.0)).otherwise(F.lit(damping))
            moved = step.select("dst", (F.col("rank") * F.col("p") * factor).alias("share"))
            ranks = (moved.unionByName(teleport).groupBy("dst").agg(F.sum("share").alias("rank"))
                     .withColumnRenamed("dst", "id"))
        ranks = ranks.checkpoint()
        rounds += rounds_per_checkpoint
        change = (ranks.join(start.withColumnRenamed("rank", "_old"), ranks["id"].eqNullSafe(start["id"]))
                  .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).collect()[0][0])
        if change is None or change < tolerance:
            return ranks.where(F.col("id").isNotNull())
    raise RuntimeError(f"ranks still change after {max_rounds} rounds")


def shortest_hops(source: DataFrame, edges: DataFrame, max_rounds: int = 10_000) -> DataFrame:
    """Fewest directed edges from the vertex in ``source`` (column ``id``) to each reachable vertex.

    Breadth-first search: each round expands the frontier by one edge and
    keeps only vertices not reached before.  Returns ``id, source, hops``.
    """
    links = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint()
    reached = source.select("id", F.col("id").alias("source"), F.lit(0).alias("hops")).checkpoint()
    frontier = reached
    for level in range(1, max_rounds + 1):
        step = (frontier.join(links, frontier["id"] == links["src"])
                .select(F.col("dst").alias("id"), "source").distinct()
                .join(reached.select("id"), "id", "left_anti"))
        frontier = step.select("id", "source", F.lit(level).alias("hops")).checkpoint()
        if frontier.isEmpty():
            return reached
        reached = reached.unionByName(frontier).checkpoint()
    raise RuntimeError(f"vertices are still being reached after {max_rounds} rounds")
