"""Connected components of a graph with integer node IDs."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from mixprep.operators.joins import skew_aware_join
from mixprep.session import materialize


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, pointing to its component's minimum node."""
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = node_indices[: len(left)]
    dst = node_indices[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each connected non-root ``node`` to ``root``, the minimum node of its component.

    ``edges_df`` has the columns ``node`` and ``other``. This alternates the small-star and
    large-star steps of Kiveris et al., "Connected components in MapReduce and beyond" (2014), until
    the graph is a star forest. Neither step adds edges or collects a node's neighbours: the minimum
    neighbour is computed by partial aggregation, and the joins that propagate it are salted.
    """
    edges = _orient_edges(edges_df, "node", "other")
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        child = when(col("root") == col("parent"), col("node")).otherwise(col("root"))
        small_star_df = skew_aware_join(edges, parents, ["node"], spread_by="root")
        edges = _orient_edges(small_star_df, child, "parent")

        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("parent")
        )
        large_star_df = skew_aware_join(
            edges, parents, ["root"], spread_by="node", how="left"
        )
        edges = _orient_edges(large_star_df, "node", coalesce("parent", "root"))
    return edges


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the component's minimum ``first_id``, to rows unique by ``node``."""
    rooted_df = nodes_df.join(find_component_roots(edges_df), "node", "left")
    rooted_df = materialize(rooted_df.withColumn("root", coalesce("root", "node")))
    min_ids_df = rooted_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return skew_aware_join(rooted_df, min_ids_df, ["root"], spread_by="node").drop(
        "root"
    )


def _orient_edges(
    edges_df: DataFrame, src: Column | str, dst: Column | str
) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``root``, minus self-loops."""
    edges = edges_df.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(edges.filter(col("node") != col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return degrees.filter(col("points") & (col("n") > 1)).count() == 0
