"""Iterative graph algorithms over edge DataFrames.

Each step joins the edge list with the current vertex values and
aggregates per vertex; Spark shuffles by vertex id and combines map-side.
Each step's vertex table is cached, and every few steps written under the
session's checkpoint folder (cutting the lineage, so a lost executor costs
at most a few steps); the convergence statistics are observed by the same
job. Only one row of statistics per step reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.materialize import StepTables


def pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tol: float = 5e-6, max_iter: int = 500) -> DataFrame:
    """PageRank with the rank of nodes without out-links spread evenly over all nodes.

    ``nodes``: column ``id``; ``edges``: distinct ``src``, ``dst`` between
    nodes. Power iteration until the largest relative change of any rank is
    below ``tol`` (the error of the result is then about
    tol * damping / (1 - damping)). Links stay where they are: a step moves only
    ranks, and what they add up to per node. Returns ``id``, ``rank``.
    """
    steps = StepTables(spark, "pagerank")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted, _ = steps.write(edges.join(out_deg, "src").select("src", "dst", (1.0 / F.col("deg")).alias("w")),
                              pinned=True)
    weighted = steps.deal(weighted, "src")
    flagged = (nodes.join(out_deg.withColumnRenamed("src", "id"), "id", "left")
               .select("id", F.col("deg").isNull().alias("dangling")))
    ranks, st = steps.write(flagged, F.count(F.lit(1)).alias("n"),
                            F.sum(F.col("dangling").cast("double")).alias("nd"))
    n = st["n"]
    if not n:
        return ranks.select("id", F.lit(None).cast("double").alias("rank"))
    ranks = ranks.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = (st["nd"] or 0.0) / n
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        contrib = (weighted.join(ranks.select(F.col("id").alias("src"), "rank").hint("shuffle_hash"), "src")
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("w")).alias("c")))
        new = (ranks.join(contrib.withColumnRenamed("dst", "id").hint("shuffle_hash"), "id", "left")
               .select("id", "dangling", F.col("rank").alias("old"),
                       (F.lit(base) + damping * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling_mass / n)))
                       .alias("rank")))
        new, st = steps.step(new, F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                              F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dmass"))
        ranks = new.select("id", "dangling", "rank")
        dangling_mass = st["dmass"] or 0.0
        if (st["delta"] or 0.0) < tol:
            break
    return steps.finish(ranks.select("id", "rank"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame,
                         max_iter: int = 100) -> DataFrame:
    """Undirected components labelled by their least id.

    ``nodes``: column ``id``; ``edges``: ``src``, ``dst``. Returns ``id``, ``component``.
    Alternates two steps until nothing changes: every node first hands its
    least neighbour to its greater neighbours, then to its lesser ones. Each
    component shrinks to a star around its least id in a number of steps that grows
    with the logarithm of its size, however long its paths are.
    """
    steps = StepTables(spark, "components")

    def least_of(pairs: DataFrame) -> DataFrame:
        return pairs.join(pairs.groupBy("src").agg(F.min("dst").alias("least")), "src")

    state = (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("digest"))
    links = (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
             .where("src > dst").distinct())
    links, before = steps.write(links, *state)
    for _ in range(max_iter):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        outer = (least_of(both).where("dst > src or dst = least")
                 .select(F.greatest("src", "dst").alias("src"),
                         F.when(F.col("dst") > F.col("src"), F.least("src", "least")).otherwise(F.col("dst")).alias("dst"))
                 .distinct())
        inner = least_of(outer)
        moved = inner.where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        links, now = steps.write(inner.select("src", F.col("least").alias("dst")).unionByName(moved).distinct(), *state)
        if now == before:
            return (nodes.join(links.withColumnRenamed("src", "id"), "id", "left")
                    .select("id", F.coalesce("dst", "id").alias("component")))
        before = now
    raise RuntimeError(f"components did not settle in {max_iter} steps")


def bfs_hops(spark: SparkSession, edges: DataFrame, seed: DataFrame, max_iter: int = 100000) -> DataFrame:
    """Fewest directed hops from the seed row(s) (column ``id``) to every reachable node.

    Returns ``id``, ``hops``. The state is the table of reached nodes; a step
    expands the nodes reached in the step before (``hops == level - 1``) and
    adds the ones not reached yet.
    """
    steps = StepTables(spark, "bfs")
    edges, _ = steps.write(edges.select("src", "dst"), pinned=True)
    visited, _ = steps.write(seed.select("id", F.lit(0).alias("hops")))
    for level in range(1, max_iter + 1):
        frontier = visited.where(F.col("hops") == level - 1).select(F.col("id").alias("src"))
        reached = (edges.join(frontier, "src").select(F.col("dst").alias("id")).distinct()
                   .join(visited.select("id"), "id", "left_anti")
                   .select("id", F.lit(level).alias("hops")))
        visited, st = steps.step(visited.unionByName(reached),
                                 F.count(F.when(F.col("hops") == level, 1)).alias("n"))
        if not st["n"]:
            return visited
    raise RuntimeError(f"nodes are still being reached after {max_iter} steps")
