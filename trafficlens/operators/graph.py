"""Graph algorithms as iterated DataFrame joins and aggregations.

Each round is a few shuffles over the edge table and ends in a reliable
checkpoint in the shared folder, so lineage stays one round long and a lost
executor costs at most that round. Only a few totals per round reach the
driver, and every algorithm runs until it has converged.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_root


def _hang_on_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select("low", "high"))
    around = both.groupBy("high").agg(F.min("low").alias("root"))
    return (both.join(around, "high").where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.least("high", "root").alias("low")))


def _hang_on_smallest_parent(edges: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest one."""
    roots = edges.groupBy("high").agg(F.min("low").alias("root"))
    siblings = (edges.join(roots, "high").where(F.col("low") > F.col("root"))
                .select(F.col("low").alias("high"), F.col("root").alias("low")))
    return siblings.union(roots.select("high", "root")).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has no other neighbour."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("up")).union(edges.select("low", F.lit(0)))
    return not (ends.groupBy("node").agg(F.sum("up").alias("ups"), F.count(F.lit(1)).alias("links"))
                .where("ups > 0 AND links > 1").count())


def component_roots(spark: SparkSession, edges: DataFrame, a: str, b: str) -> DataFrame:
    """Map every node with a link to the smallest node it can reach.

    ``edges`` holds one row per link between ``a`` and ``b``; loops, repeats
    and links with a null end say nothing and are ignored. Returns ``node``
    and ``root``, without the roots themselves. Two alternating star
    contractions shorten all paths at once, so a chain of a thousand nodes
    takes about ten rounds, and the loop ends only when all links lead straight
    to roots.
    """
    scratch_root(spark)
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
           .checkpoint())
    while not _all_stars(now):
        now = _hang_on_smallest_parent(_hang_on_smallest_neighbour(now)).checkpoint()
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))


def connected_components(spark: SparkSession, nodes: DataFrame, links: DataFrame,
                         node_col: str, via_col: str) -> DataFrame:
    """Components of a bipartite graph, labelled by their smallest node.

    ``nodes`` lists every node of the first kind (``node_col``); ``links``
    joins such nodes to connector values (``via_col``). Two nodes share a
    component when a path of links joins them. Returns ``node_col``,
    ``group_id`` (the smallest node of the component) and ``group_size``.
    """
    first = links.groupBy(via_col).agg(F.min(node_col).alias("_first"))
    edges = links.join(first, via_col).select(node_col, "_first")
    roots = component_roots(spark, edges, node_col, "_first")
    labels = (nodes.select(F.col(node_col).alias("node")).join(roots, "node", "left")
              .select("node", F.coalesce("root", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "label")
            .select(F.col("node").alias(node_col), F.col("label").alias("group_id"), "group_size"))


def pagerank(spark: SparkSession, edges: DataFrame, src: str, dst: str, weight: str,
             damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over a weighted directed graph given as an edge table.

    Nodes are all endpoints. A node passes ``damping`` of its rank to its
    targets in proportion to edge weights; nodes without outgoing edges
    spread theirs evenly over all nodes; every node also receives
    ``(1 - damping) / N``. Iterates from the uniform vector until the sum of
    absolute changes is below ``tol``; each round shrinks that sum by
    ``damping``, which must be below 1. Returns ``node`` and ``rank``.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    scratch_root(spark)
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"),
                     F.col(weight).cast("double").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    shares = (e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    sources = out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    nodes = (e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node"))).distinct()
             .join(sources, "node", "left")
             .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")).checkpoint())
    n = nodes.count()
    ranks = nodes.select("node", "has_out", F.lit(1.0 / max(n, 1)).alias("rank"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    while n:
        flow = (shares.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("p") * F.col("rank")).alias("inflow")))
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = (ranks.join(flow, "node", "left")
                 .select("node", "has_out",
                         (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
                         F.col("rank").alias("before")).checkpoint())
        totals = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))),
                           F.sum(F.when(~F.col("has_out"), F.col("rank")))).first()
        dangling = totals[1] or 0.0
        if totals[0] < tol:
            break
    shares.unpersist()
    return ranks.select("node", "rank")
