"""Connected components of a large graph, in rounds of joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import Scratch


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (``u``, ``v``) either points to one other node or is only pointed to."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("in")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("in").alias("in")).where(F.col("out") + F.col("in") > 1).isEmpty()


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(``node``, ``component``) for every node of ``links`` (``a``, ``b``); the component is its smallest node.

    The result is read from ``scratch``.
    Every round first points the larger neighbours of a node to the smallest
    node around it, then does the same for the smaller neighbours, until the
    graph is a set of stars.  No node's neighbours are gathered in one row, and
    the rounds grow with the logarithm of a component's diameter.
    """
    edges = scratch.save(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = scratch.save(large, "links-large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                                              F.col("m").alias("v")).where("u != v").distinct()
        edges = scratch.save(small, "links-small")
        if _are_stars(edges):
            break
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(stars.select("component", "component")).distinct()
