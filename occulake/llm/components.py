"""Connected components of a link table by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occulake.llm.staging import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("parent", "child")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.join(least, "node").where("near > node")
            .select(F.col("near").alias("child"), F.least("least", "node").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("child").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "child").where("parent > least").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    return moved.union(least.toDF("child", "parent")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that ``links`` (two columns of ids) names.

    component is the smallest id reachable. Only counts come to the driver. A
    node with very many links is no group in one task: minima are combined
    before the shuffle and the joins' large partitions can be split.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).distinct(), "links")
    while True:
        # Every child has one parent and no parent is a child: all are stars.
        open_ends = edges.groupBy("child").count().where("count > 1").select("child").union(
            edges.join(edges.select(F.col("child").alias("parent")), "parent", "left_semi").select("child"))
        if open_ends.isEmpty():
            break
        edges = written(_small_star(_large_star(edges)), "links")
    return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).union(
        edges.select("parent", "parent").distinct())
