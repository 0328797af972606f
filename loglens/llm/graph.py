"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.common import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``root``: every node that has a smaller one in its component, with the smallest.

    Each pass links all neighbours of a node to the smallest one nearby, first
    the larger neighbours, then the smaller ones.  The number of passes grows
    with the logarithm of a component's width.  A node's neighbours are only
    ever aggregated (a minimum), never gathered.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    before = None
    while True:
        # Large star: larger neighbours of a node point to the node's smallest neighbour.
        around = _both_ways(edges)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Small star: a node and its smaller neighbours point to the smallest of them.
        large = stored(large.distinct(), "edges")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.union(low.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
