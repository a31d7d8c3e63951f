"""Connected components of a graph of links, each named by its smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.sources.workspace import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of the links ``a``-``b`` but the smallest of each component.

    Every round ties each node's neighbours to the smallest among them, first
    the larger neighbours, then the smaller ones, until all nodes hang on their
    component's smallest node.  Rounds are written to the checkpoint folder.
    """
    checkpoint_root(links.sparkSession)
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = summary(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = small.union(least.select("u", "m")).distinct().checkpoint()
        before, state = state, summary(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    mixed = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count("*"), F.sum(mixed.bitwiseAND(0xFFFFFFFF)), F.bit_xor(mixed)).first())
