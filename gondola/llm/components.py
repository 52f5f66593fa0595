"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.stored import drop_table, stored_at
from gondola.session import fresh_dir


def _finished(edges: DataFrame) -> bool:
    """Whether the edges are stars: every node has one edge down, or only edges up."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    ends = ends.groupBy("node").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.where(F.col("down") + F.col("up") > 1).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its smallest node.

    Each round links every neighbour of a node to the smallest one, first
    for larger neighbours and then for smaller ones, until the graph is made
    of stars.  The number of rounds grows with the logarithm of the longest
    path.  A node may have any number of neighbours: minima combine before
    the shuffle and are written to a table, so that Spark can split the
    partition of a frequent node in the join of its neighbours with its minimum.
    Tables that a round has replaced are removed.  Rows with a null and loops are ignored.
    """
    spark, work, number = edges.sparkSession, fresh_dir(edges.sparkSession, "components"), 0

    def keep(df: DataFrame) -> DataFrame:
        nonlocal number
        number += 1
        return stored_at(df, f"{work}/{number}")

    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not _finished(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = keep(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = keep(large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).distinct())
        least = keep(large.groupBy("a").agg(F.min("b").alias("least")))
        small = large.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = keep(small.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
        for old in range(number - 4, number):
            drop_table(spark, f"{work}/{old}")
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
