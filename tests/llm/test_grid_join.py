"""Test the epsilon grid order join against a brute-force reference."""

import math

import numpy as np

from exemptlake.llm import queries
from exemptlake.llm.grid_join import _find_candidate_block_pairs, near_duplicate_vectors
from tests.llm.corpus import EMBEDDING_SCHEMA, INVALID_VECTORS, brute_force_components
from tests.support import read_input_rows


def brute_force(rows, threshold):
    def are_similar(left, right):
        (_, a, left_label), (_, b, right_label) = left, right
        if left_label is None or left_label != right_label or len(a) != len(b):
            return False
        return math.sumprod(a, b) / math.hypot(*a) / math.hypot(*b) >= threshold

    components = zip(rows, brute_force_components(rows, are_similar), strict=True)
    return [
        (row[0], degree, rows[root][0], rows[root] is row)
        for row, (root, degree) in components
    ]


def random_rows(count, dimensions, labels):
    points = (
        np.random.default_rng(count).normal(size=(count, dimensions)).astype(np.float32)
    )
    return [
        (n, point, labels[n % len(labels)]) for n, point in enumerate(points.tolist())
    ]


def test_many_small_blocks_with_duplicates_and_invalid_vectors(spark):
    rows = random_rows(600, 3, [1, 1, 1, 2, None])
    rows += [(n, rows[0][1], 1) for n in range(600, 900)]
    rows += [(900, [1.0, 2.0], 1), (901, [2.0, 4.0], 1)]
    invalid_rows = [
        (n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2, start=1000)
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, *invalid_rows, rows[1], (None, rows[0][1], 1)], EMBEDDING_SCHEMA
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'extra' id", "'extra' node", "'extra' group", "'extra' kept"
    )
    result_df = near_duplicate_vectors(
        embeddings_df, 0.99, within=["label"], block_rows=8
    )
    expected = brute_force(rows, 0.99) + [(n, 0, n, True) for n, _, _ in invalid_rows]
    assert sorted(result_df.collect()) == expected


def test_recursion_inside_large_blocks_without_labels(spark):
    rows = random_rows(1500, 4, [0])
    result_df = near_duplicate_vectors(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), 0.985, block_rows=1100
    )
    assert sorted(result_df.collect()) == brute_force(rows, 0.985)


def test_prunes_distant_block_pairs(spark):
    points_df = spark.range(400).selectExpr(
        "'all' group", "id place", "array(double(id)) point"
    )
    pairs = (
        _find_candidate_block_pairs(points_df, block_rows=10, axes=1, epsilon=5)
        .select("a", "b")
        .collect()
    )
    assert sorted(pairs) == [(a, b) for a in range(40) for b in (a, a + 1) if b < 40]


def test_sample_matches_brute_force(spark, sample):
    rows = sorted(tuple(row.values()) for row in read_input_rows(sample, "embeddings"))
    assert sorted(queries.duplicate_embeddings(spark, sample).collect()) == brute_force(
        rows, 0.93
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(spark.createDataFrame([], EMBEDDING_SCHEMA), 0.9).count()
        == 0
    )
