"""Distributed connected components over an edge DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from panelmend.llm.cluster import salted_join, stored
from panelmend.operators.skew import HotKeys


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component_id``, the smallest reachable node; roots are omitted.

    ``pairs`` has two columns of node ids. Duplicates are allowed, and pairs with a null are ignored.

    Each iteration hooks every node to its smallest neighbour (its parent), applies pointer jumping
    and moves the node's other edges to that parent. Path lengths halve and the edge count never
    grows. To limit skew, high-degree nodes are only aggregated or looked up in a salted join.
    """
    edges = _orient_edges(pairs, *map(col, pairs.columns), moved=lit(True))
    while not edges.where("moved").isEmpty():
        parents = stored(
            edges.groupBy("node").agg(F.min("target").alias("hook")), "hooks"
        )
        target_parents = parents.selectExpr("node AS target", "hook AS onward")
        is_parent_edge = col("target") == col("hook")
        edges_with_parent = salted_join(edges, parents, ["node"], spread_by="target")
        edges = _orient_edges(
            HotKeys.find(edges, ["target"]).join(
                edges_with_parent, target_parents, "left", spread_by="node"
            ),
            when(is_parent_edge, col("node")).otherwise(col("hook")),
            coalesce("onward", "target"),
            moved=~is_parent_edge | col("onward").isNotNull(),
        )
    return edges.selectExpr("node", "target AS component_id")


def with_component_id(df: DataFrame, node_column: str, edges: DataFrame) -> DataFrame:
    """Add the ``component_id`` of ``node_column`` to ``df``; isolated nodes get their own id."""
    components = connected_components(edges).withColumnRenamed("node", node_column)
    return df.join(components, node_column, "left").withColumn(
        "component_id", coalesce("component_id", node_column)
    )


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    edges = df.where(src != dst).groupBy(
        greatest(src, dst).alias("node"), least(src, dst).alias("target")
    )
    return stored(edges.agg(F.max(moved).alias("moved")), "links")
