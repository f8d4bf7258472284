"""Connected components of a table of links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Name each linked node after the smallest node that links lead to.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component`` for every node with a link to another one. Each pass first
    moves links of larger neighbours, then of smaller ones, to the least
    neighbour, until the links form stars: every node then points at its
    component's least node. A node with very many links is reduced to its
    minimum before the shuffle, never gathered.
    """
    shared_dir(links.sparkSession)
    edges = (
        links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    )
    while not _are_stars(edges):
        both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        moved = larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v")
        edges = moved.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one link to a smaller node, or only links to larger ones."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
