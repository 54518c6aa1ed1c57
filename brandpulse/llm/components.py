"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brandpulse.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it can reach, for every node of
    ``links`` (``a``, ``b``: long). Links may repeat and point either way.

    Each round links every neighbour of a node to the smallest of them, until each
    component is a star around its smallest node. Rounds grow with the logarithm of
    the longest chain, and are checkpointed so that a lost executor costs one round.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges, before = edges.checkpoint(), None
    while (now := _signature(edges)) != before:
        # Link each node's larger neighbours to the smallest node around it. The key has another
        # type on purpose: a node with very many links then gets an exchange that can be split.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").cast("string").alias("key"), F.least("a", "m").alias("m"))
        larger = edges.withColumn("key", F.col("b").cast("string")).join(least, "key").select("a", "m").distinct()
        # Then link each node and its smaller neighbours to the smallest of them.
        smallest = larger.groupBy("a").agg(F.min("m").alias("b"))
        smaller = larger.join(smallest, "a").where("m > b").select(F.col("m").alias("a"), "b")
        edges, before = smaller.unionByName(smallest).distinct().checkpoint(), now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges, and different for different ones but by a rare chance."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
