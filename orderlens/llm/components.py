"""Connected components of a large graph, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.tables import attach_groups, discard, stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named after its smallest node.

    In each step a node's larger neighbours, then its smaller ones, are linked to the
    smallest of them. Links never outnumber the first ones, and after a few steps each
    component is a star around its smallest node. A node may have any number of links.
    """
    edges = stored(spark, links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                   .filter("node != low").distinct(), "links")
    before = None
    while True:
        both = stored(spark, edges.union(edges.select("low", "node")), "both-ways")
        large = stored(spark, _larger_to_smallest(spark, both), "large-star")
        small = stored(spark, _all_to_smallest(spark, large), "small-star")
        state = small.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        for table, name in ((both, "both-ways"), (large, "large-star"), (edges, "links" if before is None else "small-star")):
            discard(spark, table, name)
        edges = small
        if state == before:
            break
        before = state
    return edges.union(edges.select("low", "low").distinct()).toDF("node", "component")


def _with_smallest(spark: SparkSession, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each link (node, nb) with the smallest of the node and its neighbours, and that for each node."""
    links = edges.toDF("node", "nb")
    least = stored(spark, links.groupBy("node").agg(F.min("nb").alias("nb"), F.count("*").alias("links"))
                   .select("node", F.least("node", "nb").alias("low"), "links"), "smallest-neighbours")
    return attach_groups(links, least, ["node"], "links", links.count()), least


def _larger_to_smallest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    joined, _ = _with_smallest(spark, edges)
    return joined.filter("nb > node and nb != low").select(F.col("nb").alias("node"), "low").distinct()


def _all_to_smallest(spark: SparkSession, edges: DataFrame) -> DataFrame:
    joined, least = _with_smallest(spark, edges)
    return joined.select(F.col("nb").alias("node"), "low").union(least.select("node", "low")).filter("node != low").distinct()
