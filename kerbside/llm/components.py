"""Distributed connected components for graphs of any size.

Uses the alternating large-star and small-star steps from Kiveris et al., "Connected Components in
MapReduce and Beyond", SoCC 2014. They never increase the edge count and converge quickly even on
long chains. Each node's minimum neighbour is aggregated and joined back, so no task has to collect
all edges of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, lit, stack, when

from kerbside.llm.frames import broadcast_if_small
from kerbside.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Nodes that are their own root are omitted.
    """
    edges = checkpoint(_normalize_edges(edges.toDF("node", "root")))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        min_neighbours = _find_min_neighbours(symmetric_edges).withColumnRenamed(
            "node", "root"
        )
        edges = checkpoint(
            edges.join(min_neighbours, "root").select(
                "node", col("least").alias("root")
            )
        )
        edges_with_min = edges.join(_find_min_neighbours(edges), "node")
        node_to_relink = when(col("root") == col("least"), col("node")).otherwise(
            col("root")
        )
        edges = checkpoint(
            _normalize_edges(
                edges_with_min.select(node_to_relink, "least").toDF("node", "root")
            )
        )
    return edges


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "root").alias("node"), least("node", "root").alias(
        "root"
    )
    return edges.filter("node != root").select(*endpoints).distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min(least("node", "root")).alias("least")
    )
    return broadcast_if_small(checkpoint(min_neighbours))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.select(stack(lit(2), "node", lit(True), "root", lit(False)))
    degrees = (
        endpoints.toDF("node", "points")
        .groupBy("node")
        .agg(bool_or("points"), count("*"))
    )
    return (
        degrees.toDF("node", "points", "degree").filter("points AND degree > 1").count()
        == 0
    )
