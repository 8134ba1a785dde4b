"""Tests comparing vantage-point tree search with brute-force search."""

import math

import numpy as np
import pytest

from exemptlake.llm import queries
from exemptlake.llm.neighbours import DEFAULT_RELAXATION, build_index, search_index
from exemptlake.llm.vantage_tree import VantagePointTree, _SearchState
from tests.llm.corpus import EMBEDDING_SCHEMA, INVALID_VECTORS
from tests.support import read_input_rows


def brute_force(vectors, query_ids, k):
    neighbours = {}
    for query_id in query_ids:
        scores = {
            vec_id: math.sumprod(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id and len(vector) == len(vectors[query_id])
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], start=1
        ):
            neighbours[query_id, rank, vec_id] = scores[vec_id]
    return neighbours


def as_dict(result):
    return {tuple(row[:3]): row.score for row in result.collect()}


def test_unrelaxed_search_is_exact_with_ties_duplicates_and_invalid_rows(spark):
    # Small integer coordinates produce many tied dot products and a wide range of norms.
    points = np.random.default_rng(0).integers(-4, 5, (400, 3)).astype(float).tolist()
    duplicates = [[1.0, 2.0, 2.0]] * 200
    vectors_2d = [[1.0, 2.0], [3.0, 1.0]]
    vectors = dict(enumerate([*filter(any, points), *duplicates, *vectors_2d]))
    rows = [*vectors.items(), (0, vectors[0]), (None, vectors[1])]
    rows += enumerate(INVALID_VECTORS, start=900)
    df = spark.createDataFrame([(*row, 0) for row in rows], EMBEDDING_SCHEMA)
    df = df.selectExpr(
        "*", "'extra' id", "'extra' vector", "'extra' shard", "'extra' score"
    )
    index = build_index(df, shard_rows=150, leaf_rows=4)
    result = search_index(index, df, 5, relaxation=1, block_rows=250)
    assert index.count() > 3
    assert as_dict(result) == brute_force(vectors, vectors, 5)


def test_sample_search_meets_recall_target_with_exact_scores(spark, sample):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_input_rows(sample, "embeddings")
    }
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    actual = as_dict(queries.nearest_embeddings(spark, sample))
    assert {key[:2] for key in actual} == {key[:2] for key in expected}
    assert len(
        {key[::2] for key in actual} & {key[::2] for key in expected}
    ) >= 0.9 * len(expected)
    for (query_id, _, vec_id), score in actual.items():
        assert score == pytest.approx(
            math.sumprod(vectors[query_id], vectors[vec_id]), abs=1e-14
        )


def test_relaxation_prunes_more_of_the_tree(monkeypatch):
    points = np.random.default_rng(1).normal(size=(4000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = VantagePointTree.build(np.arange(4000), points, 32)
    scan_fractions = []
    scan = _SearchState._scan

    def counting_scan(state, rows, active_queries):
        scan_fractions[-1] += (
            (rows.stop - rows.start) * len(active_queries) / (4000 * 200)
        )
        scan(state, rows, active_queries)

    def search(relaxation):
        scan_fractions.append(0)
        return set(
            zip(
                *tree.search(np.arange(200), points[:200], 10, relaxation)[:2],
                strict=True
            )
        )

    monkeypatch.setattr(_SearchState, "_scan", counting_scan)
    exact, relaxed = search(1), search(2)
    assert 3 * scan_fractions[1] < scan_fractions[0] < 0.5
    assert len(exact & relaxed) >= 0.9 * len(exact)


@pytest.mark.parametrize("dimensions", [4, 16, 64])
def test_default_relaxation_maintains_recall_with_varying_norms(dimensions):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(8000, dimensions)) * rng.lognormal(size=(8000, 1))
    points[-1] *= 1e20
    scores = np.where(np.eye(200, 8000), -np.inf, points[:200] @ points.T)
    expected = {
        (query_id, vec_id)
        for query_id in range(200)
        for vec_id in np.argsort(scores[query_id])[-20:]
    }
    tree = VantagePointTree.build(np.arange(8000), points, 128)
    for relaxation, min_recall in ((1, 1), (DEFAULT_RELAXATION, 0.9)):
        result = tree.search(np.arange(200), points[:200], 20, relaxation)
        assert len(
            expected.intersection(zip(*result[:2], strict=True))
        ) >= min_recall * len(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], EMBEDDING_SCHEMA)
    assert search_index(build_index(empty_df), empty_df, 3).count() == 0
