"""Iterative graph algorithms on edge DataFrames.

Each iteration is a join of the edges with the current vertex values and a
grouped aggregate; the values are checkpointed every round (to the session's
shared checkpoint folder) so lineage stays short and a lost executor costs one
round, not the whole history. Only tiny convergence figures reach the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, self loops dropped, repeats removed."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull())
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def vertices_of(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    return edges.select(F.col(src).alias("v")).unionByName(
        edges.select(F.col(dst).alias("v"))).where(F.col("v").isNotNull()).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest vertex id of each vertex's component, by alternating star contraction.

    Each round first ties every vertex's larger neighbours to its smallest
    neighbour, then every vertex's smaller neighbours to their smallest. Both
    steps keep components as they are and halve long chains, so the rounds
    grow with the logarithm of the longest chain. The loop ends when a round
    changes nothing: every edge then runs from a vertex to its component's
    smallest. A vertex without edges is its own component.
    """
    links = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct().checkpoint()
    before = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_m"))
        large = both.where(F.col("dst") > F.col("src")).join(least, "src").select(
            F.col("dst").alias("src"), F.least("_m", "src").alias("dst")).distinct()
        least = large.groupBy("src").agg(F.min("dst").alias("_m"))
        small = large.join(least, "src").select(
            F.explode(F.array(F.struct("src", F.col("_m").alias("dst")),
                              F.struct(F.col("dst").alias("src"), F.col("_m").alias("dst")))).alias("e")).select("e.*")
        links = small.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    return vertices.select("v").join(links.select(F.col("src").alias("v"), F.col("dst").alias("_root")), "v", "left").select(
        "v", F.coalesce("_root", "v").alias("label"))


def bfs_hops(edges: DataFrame, source) -> DataFrame:
    """Fewest hops from ``source`` to every reachable vertex (edges both ways).

    ``source`` is a one-row DataFrame with column ``v`` or a literal id.
    """
    if isinstance(source, DataFrame):
        frontier = source.select("v")
    else:
        frontier = edges.sparkSession.range(1).select(F.lit(source).cast("long").alias("v"))
    visited = frontier.select("v", F.lit(0).cast("long").alias("hops")).checkpoint()
    frontier = visited.select("v")
    for depth in count(1):
        nxt = edges.join(frontier, edges["src"] == frontier["v"], "left_semi").select(
            F.col("dst").alias("v")).distinct()
        nxt = nxt.join(visited, "v", "left_anti").checkpoint()
        if nxt.limit(1).count() == 0:
            break
        visited = visited.unionByName(nxt.select("v", F.lit(depth).cast("long").alias("hops"))) \
            .checkpoint()
        frontier = nxt
    return visited


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-8,
             check_every: int = 10) -> DataFrame:
    """PageRank over directed edges (``src`` -> ``dst``, distinct, no self loops).

    A vertex without out-edges spreads its rank evenly over all vertices, so
    ranks always sum to one. Every round is checkpointed, so its plan reads
    only the previous round's stored ranks; every ``check_every`` rounds the
    largest relative change of a rank is measured, and iteration stops once
    it is below ``tol``.
    """
    verts = vertices_of(edges).checkpoint()
    n = verts.count()
    out_deg = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("deg"))
    base = verts.join(out_deg, "v", "left").select(
        "v", F.coalesce("deg", F.lit(0)).alias("deg")).checkpoint()
    ranks = base.select("v", "deg", F.lit(1.0 / n).alias("rank")).checkpoint()
    teleport = (1.0 - damping) / n
    for i in count(1):
        dangling = ranks.where(F.col("deg") == 0).agg(
            F.coalesce(F.sum("rank"), F.lit(0.0)).alias("_d"))
        contrib = edges.join(ranks.where(F.col("deg") > 0), edges["src"] == ranks["v"]).groupBy(
            F.col("dst").alias("v")).agg(F.sum(F.col("rank") / F.col("deg")).alias("_in"))
        new = base.join(contrib, "v", "left").select(
            "v", "deg",
            (F.lit(teleport) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0))
                                                 + dangling.scalar() / F.lit(n))).alias("rank"))
        new = new.checkpoint()
        if i % check_every == 0:
            delta = new.join(ranks.select("v", F.col("rank").alias("_old")), "v").agg(
                F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank"))).first()[0]
            ranks = new
            if delta is not None and delta < tol:
                break
        else:
            ranks = new
    return ranks.select("v", "rank")
