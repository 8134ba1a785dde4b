"""Near-duplicate detection for embeddings using an exact epsilon grid order join.

Unit vectors with cosine similarity at least t are within ε = √(2 − 2t) of each other, as are their
projections onto the leading principal axes. Vectors are sorted by cell in a grid of width ε on
those axes. Intervals of the sorted vectors are joined recursively, pruning any pair whose bounding
boxes are more than ε apart. Spark runs the upper levels of the recursion on bounding boxes only,
down to blocks of vectors; a task then continues the recursion within one pair of blocks.

See Böhm, Braunmüller, Krebs and Kriegel, "Epsilon grid order" (2001). Pruning depends on the data:
for isotropic vectors, nearly all pairs of blocks with the same label must be compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.llm.arrays import to_lists, to_matrix
from exemptlake.llm.links import (
    TILE_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    summarize_tile,
)
from exemptlake.llm.rows import with_row_number
from exemptlake.llm.vectors import (
    ROUNDING_TOLERANCE,
    rowwise_dot_products,
    l2_normalize,
    prepare_vectors,
)
from exemptlake.session import materialize, get_shuffle_partitions

# Number of subintervals per interval of blocks at each Spark level of the recursion.
_FAN_OUT = 16
# Within a task, intervals up to this size are compared with a single matrix multiplication.
_LEAF_ROWS = 256


def _compute_principal_axes(
    nodes: DataFrame, num_axes: int, sample_rows: int
) -> np.ndarray:
    """Return the principal axes of a sample as orthonormal columns, zero-padded to ``num_axes``.

    Any orthonormal or zero columns give correct results; principal axes prune the most.
    """
    sample = (
        nodes.orderBy(xxhash64("node")).limit(sample_rows).select("vector").toArrow()[0]
    )
    if not len(sample):
        return np.zeros((1, num_axes))
    dims = sample.combine_chunks().value_lengths().to_numpy()
    unit_vectors = l2_normalize(
        to_matrix(sample.filter(dims == np.bincount(dims).argmax()))
    )
    centered = unit_vectors - unit_vectors.mean(axis=0)
    axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, ::-1][:, :num_axes]
    return np.pad(axes, ((0, 0), (0, num_axes - axes.shape[1])))


def _sort_by_grid_order(
    nodes: DataFrame, axes: np.ndarray, epsilon: float
) -> DataFrame:
    """Add each vector's projection (``point``) and grid-order index in its group (``place``)."""

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        points = np.empty((len(vectors), axes.shape[1]))
        for dim in np.unique(dims):
            unit_vectors = l2_normalize(to_matrix(vectors.filter(dims == dim)))
            points[dims == dim] = unit_vectors[:, : len(axes)] @ axes[:dim]
        return to_lists(points)

    cell = transform("point", lambda coordinate: floor(coordinate / epsilon))
    projected = nodes.withColumn("point", project("vector")).withColumn("cell", cell)
    return with_row_number(projected, ["group"], ["cell", "node"], "place").drop("cell")


def _merge_bounding_boxes(boxes: DataFrame, merge_factor: int, axes: int) -> DataFrame:
    """Compute one bounding box for every ``merge_factor`` consecutive intervals."""
    corners = (
        array(*(agg_fn(col(corner)[axis]) for axis in range(axes))).alias(corner)
        for corner, agg_fn in (("low", F.min), ("high", F.max))
    )
    return boxes.groupBy(
        "group", expr(f"number DIV {merge_factor}").alias("number")
    ).agg(*corners)


def _find_candidate_block_pairs(
    sorted_nodes: DataFrame, block_rows: int, axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs (``group``, ``a`` <= ``b``) with bounding boxes within ``epsilon``."""
    points = sorted_nodes.selectExpr(
        "group", "place AS number", "point AS low", "point AS high"
    )
    blocks = materialize(_merge_bounding_boxes(points, block_rows, axes))
    gaps = (
        f"greatest(a_low[{i}] - b_high[{i}], b_low[{i}] - a_high[{i}], 0)"
        for i in range(axes)
    )
    is_close = expr(" + ".join(f"pow({gap}, 2)" for gap in gaps)) <= epsilon**2

    def join_intervals(boxes: DataFrame, max_index: int) -> DataFrame:
        if max_index == 0:
            return boxes.selectExpr("group", "number AS a", "number AS b")
        pairs = join_intervals(
            _merge_bounding_boxes(boxes, _FAN_OUT, axes), max_index // _FAN_OUT
        )
        for side in "ab":
            children = expr(
                f"explode(sequence({side} * {_FAN_OUT}, ({side} + 1) * {_FAN_OUT} - 1))"
            )
            side_boxes = boxes.toDF("group", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(side_boxes, ["group", side])
        return pairs.filter("a <= b").filter(is_close).select("group", "a", "b")

    return join_intervals(blocks, blocks.agg(F.max("number")).first()[0] or 0)


def _split_in_half(interval: slice) -> list[slice]:
    mid = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= _LEAF_ROWS
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, mid), slice(mid, interval.stop)]
    )


def _find_candidate_leaf_pairs(
    points: np.ndarray, a: slice, b: slice, epsilon: float
) -> Iterator[tuple[slice, slice]]:
    """Split two equal or disjoint intervals into leaf pairs whose boxes are within ``epsilon``."""
    gaps = np.maximum(
        points[a].min(0) - points[b].max(0), points[b].min(0) - points[a].max(0)
    )
    if np.linalg.norm(np.maximum(gaps, 0)) > epsilon:
        return
    self_pairs = combinations_with_replacement(_split_in_half(a), 2)
    for pair in self_pairs if a == b else product(_split_in_half(a), _split_in_half(b)):
        yield from (
            [pair]
            if pair == (a, b)
            else _find_candidate_leaf_pairs(points, *pair, epsilon)
        )


def _join_blocks(tile: pa.Table, threshold: float, epsilon: float) -> pa.Table:
    """Find and summarize the similarity edges within one block or between two blocks."""
    members = tile["members"].combine_chunks().flatten()
    unit_vectors = l2_normalize(to_matrix(members.field("vector")))
    left = slice(0, len(tile["members"][0]))
    right = left if len(tile) == 1 else slice(left.stop, len(members))
    edges = [np.empty((2, 0), np.int64)]
    for a, b in _find_candidate_leaf_pairs(
        to_matrix(members.field("point")), left, right, epsilon
    ):
        cosines = unit_vectors[a] @ unit_vectors[b].T
        is_candidate = cosines >= threshold - ROUNDING_TOLERANCE
        pairs = np.array(np.nonzero(is_candidate)) + [[a.start], [b.start]]
        cosines = cosines[is_candidate]
        borderline = cosines < threshold + ROUNDING_TOLERANCE
        cosines[borderline] = rowwise_dot_products(
            unit_vectors, pairs[0, borderline], unit_vectors, pairs[1, borderline]
        )
        edges.append(pairs[:, (cosines >= threshold) & (pairs[0] < pairs[1])])
    nodes = members.field("node").to_numpy()
    weights = members.field("weight").to_numpy()
    return summarize_tile(nodes, weights, *np.hstack(edges))


def _compute_tile_edges(
    sorted_nodes: DataFrame,
    block_pairs: DataFrame,
    block_rows: int,
    threshold: float,
    epsilon: float,
) -> DataFrame:
    """Co-locate the one or two blocks of each candidate pair and summarize their edges."""
    member = struct("place", "node", "weight", "vector", "point")
    blocks = sorted_nodes.groupBy(
        "group", expr(f"place DIV {block_rows}").alias("block")
    ).agg(sort_array(collect_list(member)).alias("members"))
    tile_blocks = block_pairs.withColumn(
        "block", explode(array_distinct(array("a", "b")))
    )
    join_tile = partial(_join_blocks, threshold=threshold, epsilon=epsilon)
    return (
        tile_blocks.join(blocks, ["group", "block"])
        .repartition(
            get_shuffle_partitions(sorted_nodes.sparkSession), "group", "a", "b"
        )
        .groupBy("group", "a", "b")
        .applyInArrow(lambda tile: join_tile(tile), TILE_SUMMARY_SCHEMA)
    )


def near_duplicate_vectors(
    df: DataFrame,
    threshold: float,
    *,
    within: Sequence[str] = (),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    grid_axes: int = 8,
    block_rows: int = 2048,
    axes_sample_rows: int = 4096,
) -> DataFrame:
    """Match vectors with cosine similarity >= ``threshold`` and equal ``within`` column values.

    Returns one row per id with ``n_links`` (the number of other vectors matched), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether it has that id). Identical
    vectors always match and are deduplicated before comparison. The axes are fitted on
    ``axes_sample_rows`` vectors, which affects performance but not the result.

    Malformed rows are handled as described in ``prepare_vectors``. Invalid vectors and rows with a
    null in ``within`` match nothing, and vectors of different dimensions never match. Empty input
    gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("The threshold must be a cosine")
    epsilon = math.sqrt(2 - 2 * threshold + ROUNDING_TOLERANCE)
    required_columns = ["vector", *(f"more._{i}" for i in range(len(within)))]
    is_matchable = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in required_columns)
    )
    group_key = to_json(struct("more", size("vector").alias("length")))
    vectors = materialize(
        prepare_vectors(df, id_column, vector_column, *within)
        .withColumn("group", group_key)
        # Unmatchable rows use their own id as the join key, which also avoids skew.
        .withColumn("value", md5(concat("group", col("vector").cast("string"))))
        .withColumn(
            "value",
            when(is_matchable, col("value")).otherwise(col("id").cast("string")),
        )
    )
    nodes = materialize(
        vectors.filter(is_matchable)
        .groupBy("value", "group")
        .agg(
            expr("min(id) node"), expr("count(*) weight"), expr("first(vector) vector")
        )
    )
    axes = _compute_principal_axes(nodes, grid_axes, axes_sample_rows)
    sorted_nodes = materialize(_sort_by_grid_order(nodes.drop("value"), axes, epsilon))
    block_pairs = _find_candidate_block_pairs(
        sorted_nodes, block_rows, grid_axes, epsilon
    )
    classes = assign_duplicate_classes(
        nodes.selectExpr("value", "node", "weight", "node AS least_key"),
        _compute_tile_edges(sorted_nodes, block_pairs, block_rows, threshold, epsilon),
    )
    component_id = coalesce("class_key", "id")
    return vectors.join(classes, "value", "left").select(
        col("id").alias(id_column),
        coalesce_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )
