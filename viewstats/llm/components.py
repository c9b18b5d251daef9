"""Connected components of a graph that is stored as pairs of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` for every node of ``edges`` (columns ``a`` and ``b``).

    In each round every node joins its neighbour of most links, or itself, and
    the graph shrinks to the joined nodes.  A star is done in one round; ties
    are broken by lot, so that long chains shrink by a constant factor.
    ``component`` is one of the nodes.
    Each round is written to the session's work folder.
    """
    edges = saved(edges.where("a != b").select("a", "b").distinct(), "component-edges")
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not edges.isEmpty():
        turn += 1

        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        degree = both.groupBy("a").agg(F.count("*").alias("links"))
        rank = F.struct(-F.col("links"), F.xxhash64(F.lit(turn), "b"), F.col("b").alias("node"))
        near = both.unionAll(degree.select("a", F.col("a").alias("b"))).join(degree.withColumnRenamed("a", "b"), "b")
        joined = saved(near.groupBy("a").agg(F.min(rank)["node"].alias("to")), "component-joined")
        labels = saved(
            labels.join(joined.withColumnRenamed("a", "component"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")), "component-labels")
        ends = edges.join(joined.withColumnRenamed("to", "x"), "a").join(joined.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        edges = saved(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "component-edges")
    return labels
