"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.execution import checkpoint_and_clean_shuffles
from courtline.operators.relational import join_aggregate


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` has two columns of any orderable type and is treated as undirected. Duplicate edges, self-loops
    and edges with a null endpoint are ignored. The smallest node of a component has no output row, so callers
    should default to the node itself, as they do for isolated nodes.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), converging in O(log^2 n) iterations at worst. Each step needs only the minimum neighbour
    of each node, so the neighbours of a high-degree node are never collected in a single task.
    """
    valid_edges = edges.toDF("one", "other").filter(F.col("one") != F.col("other"))
    directed_edges = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("neighbour"),
    )
    directed_edges = checkpoint_and_clean_shuffles(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpoint_and_clean_shuffles(
            _small_star(checkpoint_and_clean_shuffles(_large_star(directed_edges)))
        )
    return directed_edges.withColumnRenamed("neighbour", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "neighbour")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count_if(F.col("side") == 0).alias("downward"), F.count("*").alias("degree")
    )
    return not degrees.filter((F.col("downward") > 0) & (F.col("degree") > 1)).count()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_aggregate(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("node", "neighbour"),
        ["neighbour"],
    )
    return joined.select("node", F.coalesce("smallest", "neighbour").alias("neighbour"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_aggregate(edges, _find_min_neighbours(edges), ["node"], "inner")
    node = F.when(F.col("neighbour") == F.col("smallest"), F.col("node")).otherwise(
        F.col("neighbour")
    )
    return joined.select(
        node.alias("node"), F.col("smallest").alias("neighbour")
    ).distinct()
