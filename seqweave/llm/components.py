"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqweave.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    """Each node tells its larger neighbours the smallest node it can see."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Each node ties itself and its smaller neighbours to the smallest of them."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
            .where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with the smallest node that it
    reaches.

    Returns ``node, component`` for nodes that have a link to another node; self-links and
    repeated links change nothing, and an empty table gives an empty one.  Alternating star
    steps need a number of rounds that grows with the logarithm of the longest path, and
    every round is written to the checkpoint folder.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a > b").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = cut_lineage(_small_star(_large_star(edges)))
