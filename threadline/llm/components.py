"""Connected components of large link tables, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every linked node the smallest node reachable from it.

    `links` has the columns a and b, of one orderable type; direction,
    repetitions and self-links do not matter. Each round links every node's
    neighbours to the smallest of them, first the larger neighbours and then
    the smaller ones, until every component is a star around its smallest
    node. Rounds grow with the logarithm of the component sizes; each one ends
    in the shared checkpoint folder.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        new = cut_lineage(small.select("e.a", "e.b").where("a != b").distinct())
        if fingerprint(new) == fingerprint(edges):
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        edges = new


def fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
