"""Clustering of similarity join matches into duplicate classes without materializing every edge.

A cluster of n near-duplicates has n² edges. A join therefore compares bounded *tiles* of nodes and
emits only two values per node: the number of rows it matches in the tile, and the root of its
connected component within the tile. A node is a distinct value, weighted by its row count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from exemptlake.functions.columns import coalesce_zero
from exemptlake.operators.graph import connected_components
from exemptlake.operators.joins import join_aggregated
from exemptlake.session import materialize

TILE_SUMMARY_SCHEMA = "node bigint, root bigint, links bigint"


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component, using union-find."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def summarize_tile(
    nodes: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarize edges between ``nodes[left]`` and ``nodes[right]`` as ``TILE_SUMMARY_SCHEMA``."""
    num_nodes = len(nodes)
    degrees = np.bincount(left, weights[right], num_nodes) + np.bincount(
        right, weights[left], num_nodes
    )
    has_edges = degrees > 0
    roots = nodes[_find_component_roots(num_nodes, left, right)]
    return pa.table(
        {
            "node": nodes[has_edges],
            "root": roots[has_edges],
            "links": degrees[has_edges].astype(np.int64),
        }
    )


def compute_components(tile_summaries: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` with at least one edge."""
    edges = tile_summaries.filter("node <> root").selectExpr("node AS a", "root AS b")
    return connected_components(edges.distinct())


def assign_duplicate_classes(nodes: DataFrame, tile_summaries: DataFrame) -> DataFrame:
    """Add ``n_links`` and ``class_key`` to the ``nodes`` (``node``, ``weight``, ``least_key``).

    ``n_links`` counts the other rows matched by each row of the node, including exact duplicates,
    provided that each edge appears in only one tile. ``class_key`` is the minimum key in the node's
    connected component.
    """
    summaries = materialize(tile_summaries)
    components = compute_components(summaries)
    class_keys = (
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("least_key").alias("class_key"))
    )
    degrees = summaries.groupBy("node").agg(F.sum("links").alias("n_links"))
    matched_nodes = (
        join_aggregated(components, class_keys, ["component"])
        .drop("component")
        .join(degrees, "node")
    )
    return nodes.join(matched_nodes, "node", "left").withColumns(
        {
            "n_links": coalesce_zero("n_links") + col("weight") - 1,
            "class_key": coalesce("class_key", "least_key"),
        }
    )
