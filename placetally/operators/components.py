"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from placetally.operators import Materialize
from placetally.operators.joins import null_safe_join, with_group_aggregates


def connected_components(input_edges: DataFrame, materialize: Materialize) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by its smallest node. That root node gets no row of its own.

    ``input_edges`` has two node columns. Alternating small-star and large-star steps (Kiveris et al., 2014) reduce
    each component to a star in a number of iterations polylogarithmic in its size. The edge count never grows, and
    no task needs all edges of one node. ``materialize`` persists each iteration; the last one is the result.
    """
    src, dst = input_edges.columns
    edges = input_edges.filter(col(src) != col(dst))
    edges = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("component")
    )
    while True:
        edges = materialize(_large_star(_small_star(edges)).distinct())
        if _is_star_forest(edges):
            return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of those neighbors."""
    node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    with_min_neighbor = with_group_aggregates(
        edges, ["node"], F.min("component").alias("smallest")
    )
    return with_min_neighbor.select(
        node.alias("node"), col("smallest").alias("component")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    min_neighbors = (
        edges.groupBy("node").agg(F.min("component")).toDF("component", "onward")
    )
    joined = null_safe_join(edges, min_neighbors, ["component"], "left")
    return joined.select("node", coalesce("onward", "component").alias("component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a leaf (one outgoing edge, none incoming) or a root (only incoming edges)."""
    nodes = edges.selectExpr("stack(2, node, true, component, false) AS (node, points)")
    return (
        nodes.groupBy("node")
        .agg((bool_or("points") & (count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )
