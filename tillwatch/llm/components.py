"""Connected components via alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.steps import MaterializeFn


def find_connected_components(
    edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return each connected ``node`` with its ``root``, the minimum node in its component.

    ``edges`` has columns ``node`` and ``other``. Neighbours are only ever aggregated to their
    minimum, so no task collects an adjacency list. A path of n edges takes about log n iterations.
    """
    edges = materialize(orient_edges(edges).distinct())
    while not _is_star_forest(edges):
        edges = materialize(
            _apply_small_star(
                materialize(_apply_large_star(edges, materialize)), materialize
            )
        )
    roots = edges.select(F.col("other").alias("node"), "other").distinct()
    return edges.unionByName(roots).withColumnRenamed("other", "root")


def orient_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and direct each edge from the larger node to the smaller."""
    return edges.where(F.col("node") != F.col("other")).select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))


def _apply_large_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = materialize(
        _find_min_neighbours(_symmetrize_edges(edges))
    ).withColumnRenamed("node", "other")
    return (
        edges.join(min_neighbours, "other")
        .select("node", F.col("least").alias("other"))
        .distinct()
    )


def _apply_small_star(edges: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = materialize(_find_min_neighbours(edges))
    new_edges = min_neighbours.union(
        edges.join(min_neighbours, "node").select("other", "least")
    )
    return orient_edges(new_edges.withColumnRenamed("least", "other")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return (
        degrees.where((F.col("degree") > 1) & (F.col("least") < F.col("node"))).count()
        == 0
    )
