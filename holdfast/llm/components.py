"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, and the edge count never increases. Adjacency lists are
never collected: each node's neighbours are aggregated to their minimum, which is joined back with a skew-aware join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import skew_aware_join
from holdfast.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), return each ``node`` with the smallest node in its component as ``root``.

    Root nodes have no row of their own in the output.
    """
    oriented_edges = edges.select(
        F.greatest("node", "other").alias("node"),
        F.least("node", "other").alias("other"),
    )
    edges = _deduplicate_edges(oriented_edges)
    while True:
        symmetric_edges = edges.unionByName(
            edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        )
        min_neighbours = _find_min_neighbours(symmetric_edges)
        if not min_neighbours.filter(
            (F.col("lowest") < F.col("node")) & (F.col("rows") > 1)
        ).count():
            return edges.withColumnRenamed("other", "root")
        edges = _deduplicate_edges(
            _relink_to_min_neighbour(
                symmetric_edges.filter(F.col("other") > F.col("node")), min_neighbours
            )
        )
        min_neighbours = _find_min_neighbours(edges)
        edges = _deduplicate_edges(
            _relink_to_min_neighbour(edges, min_neighbours).unionByName(
                min_neighbours.select("node", F.col("lowest").alias("other"))
            )
        )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return materialize(edges.filter(F.col("node") != F.col("other")).distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbour = F.min(F.least("node", "other")).alias("lowest")
    return materialize(
        edges.groupBy("node").agg(min_neighbour, F.count("*").alias("rows"))
    )


def _relink_to_min_neighbour(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge (``node``, ``other``) with an edge from ``other`` to the minimum neighbour of ``node``."""
    joined = skew_aware_join(
        edges, min_neighbours.drop("rows"), "node", row_counts=min_neighbours
    )
    return joined.select(F.col("other").alias("node"), F.col("lowest").alias("other"))
