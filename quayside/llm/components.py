"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.runtime import materialize, scratch


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``raw_edges`` has two columns of node ids, in either order. Self-loops, duplicates and edges with a null endpoint
    are ignored. No step collects a node's neighbours: each computes a minimum with map-side aggregation and joins it
    back.
    """
    id_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    ).where("node > root")
    with scratch(raw_edges.sparkSession) as keep:
        edges = materialize(edges.distinct())
        while not _has_converged(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return keep(edges)


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum of each node's smaller neighbours.

    The result is materialized because Spark splits a skewed join only if neither side comes directly from an aggregate.
    """
    return materialize(edges.groupBy("node").agg(F.min("root").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_find_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.where("is_leaf AND degree > 1").count() == 0
