"""The post link graph: duplicate clusters, hop distances and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalens.operators.graph import bfs_hops, connected_components, pagerank, undirected, vertices_of
from qalens.sources.storage import shared_dir
from qalens.sources.tables import scan_table

DUPLICATE = 3


def duplicate_clusters(post_links: DataFrame) -> DataFrame:
    """Connected components of the duplicate links, one canonical id each."""
    dup = post_links.where(F.col("link_type_id") == DUPLICATE)
    verts = vertices_of(dup, "post_id", "related_post_id")
    labels = connected_components(verts, undirected(dup, "post_id", "related_post_id"))
    sizes = labels.groupBy(F.col("label").alias("_c")).agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, labels["label"] == sizes["_c"]).select(
        F.col("v").alias("post_id"), F.col("label").alias("cluster_id"), "cluster_size")


def most_linked(post_links: DataFrame) -> DataFrame:
    """The related post with most distinct linking posts (smallest id on ties), as column v."""
    per = post_links.groupBy("related_post_id").agg(F.count_distinct("post_id").alias("_n"))
    return per.orderBy(F.col("_n").desc(), F.col("related_post_id").asc()).limit(1).select(
        F.col("related_post_id").alias("v"))


def link_hops_from_hot(post_links: DataFrame) -> DataFrame:
    """Fewest link hops from the most linked-to question to every reachable post."""
    edges = undirected(post_links, "post_id", "related_post_id").checkpoint()
    hops = bfs_hops(edges, most_linked(post_links))
    return hops.select(F.col("v").alias("post_id"), "hops")


def linked_post_rank(post_links: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of posts over directed links, with each post's distinct in-links."""
    edges = post_links.select(F.col("post_id").alias("src"), F.col("related_post_id").alias("dst")) \
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull()
               & (F.col("src") != F.col("dst"))).distinct().checkpoint()
    ranks = pagerank(edges, damping)
    inl = edges.groupBy(F.col("dst").alias("_v")).agg(F.count(F.lit(1)).alias("in_links"))
    return ranks.join(inl, ranks["v"] == inl["_v"], "left").select(
        F.col("v").alias("post_id"), "rank", F.coalesce("in_links", F.lit(0)).alias("in_links"))


def run_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return duplicate_clusters(scan_table(spark, "post_links", root))


def run_link_hops_from_hot(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return link_hops_from_hot(scan_table(spark, "post_links", root))


def run_linked_post_rank(spark: SparkSession, root: str) -> DataFrame:
    shared_dir(spark)
    return linked_post_rank(scan_table(spark, "post_links", root))
