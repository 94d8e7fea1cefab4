"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it can reach.

    ``links`` has two columns of one integer type, in any order and with
    repeats; links to oneself or with a null are ignored. Every round hangs
    the neighbours of a node below their smallest one, first the larger
    neighbours and then the smaller ones, until all hang directly below the
    smallest node: a logarithmic number of rounds, even for long chains, and
    none for links that are so from the start. No node's neighbours are ever
    gathered in one row. Returns ``node`` and ``component``.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def _settled(edges: DataFrame) -> bool:
    """Whether each node hangs below one other at most, and none of those hangs below another."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("below")).union(edges.select("v", F.lit(0)))
    return not ends.groupBy("node").agg(F.sum("below").alias("below"), F.min("below").alias("least")) \
        .where("below > 1 or (below = 1 and least = 0)").count()
