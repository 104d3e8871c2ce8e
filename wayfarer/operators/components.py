"""Connected components of a graph that no single machine can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    `links` has two columns of one type; direction and repeats do not matter.
    Returns node and component.  Nodes without a link to another node are
    absent.

    Each round points every node's neighbours at the smallest of them, first for
    larger neighbours and then for smaller ones, until nothing changes.  The
    graph never gets more links than it has, and long chains shrink by a factor
    each round.  Rounds are checkpointed, so a lost executor costs one round.
    """
    a, b = links.columns
    edges = _down(links.select(F.col(a).alias("u"), F.col(b).alias("v"))).checkpoint()
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        edges = _down(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(edges.groupBy("u").agg(F.min("v").alias("v"))))
        low = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = _down(edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                      .union(low.select("u", F.col("m").alias("v")))).checkpoint()
        now = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        state = now


def _down(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
