"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import written


# Edges of one output file; few files keep rounds on small graphs short.
FILE_EDGES = 200_000
LEAST_FILES = 8


def _all_stars(edges: DataFrame) -> bool:
    """Is every node either a centre or linked to one centre alone?"""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.agg(F.coalesce(F.max(F.col("up") + F.col("down")), F.lit(0))).first()[0] <= 1


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the edges (a, b); a component is named by its smallest node.

    Each round links the neighbours of every node to its smallest neighbour, first the
    larger ones, then the smaller ones.  This ends with one star per component after a
    number of rounds that grows with the logarithm of the graph's size.  A graph without
    edges has no nodes.
    """
    edges = written(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "edges")
    files = max(LEAST_FILES, edges.count() // FILE_EDGES)
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .where("a != b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a != b")
        edges = written(smaller.unionByName(lowest.withColumnRenamed("low", "b")).distinct().coalesce(files), "edges")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
