"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattloom.llm.staging import store


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with its ``component``, the smallest reachable node.

    The smallest node itself has no row. Even long chains converge in few iterations, the edge count never grows, and
    every iteration is materialized. Neighbours are only aggregated or joined, never collected, so the work for a
    high-degree node can be distributed across many tasks.
    """
    edges_df = store(_orient_edges(pairs_df), "links")
    while True:
        adjacency_df = edges_df.selectExpr(
            "inline(array((node, parent), (parent AS node, node AS parent)))"
        )
        nodes_df = adjacency_df.groupBy("node").agg(
            F.min("parent").alias("least"), F.count("*").alias("degree")
        )
        inner_df = store(
            nodes_df.where("least < node AND degree > 1").selectExpr(
                "node AS parent", "least"
            ),
            "inner",
        )
        if inner_df.isEmpty():
            return edges_df.withColumnRenamed("parent", "component")
        large_star_df = edges_df.join(inner_df, "parent", "left").selectExpr(
            "node", "coalesce(least, parent) AS parent"
        )
        large_star_df = store(large_star_df, "links")
        min_parent_df = store(
            large_star_df.groupBy("node").agg(F.min("parent").alias("b")), "lowest"
        )
        small_star_df = large_star_df.join(min_parent_df, "node").selectExpr(
            "IF(parent = b, node, parent) AS a", "b"
        )
        edges_df = store(_orient_edges(small_star_df), "links")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    return (
        edges_df.where("a <> b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
