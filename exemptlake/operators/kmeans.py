"""k-means for low-dimensional points in the unit cube, implemented as iterative aggregations.

Random initializations often converge to a poor local optimum, and each restart would cost many
passes over the data. Restarts therefore run on a histogram, and only the best result is refined on
the full dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    count,
    expr,
    floor,
    lit,
)

log = logging.getLogger(__name__)

# Approximate upper bound on histogram cells, regardless of the number of points.
_MAX_CELLS = 40_000
_NUM_INITS = 16
_ITERATIONS_PER_INIT = 25
# Centroids have converged once they move less than this.
_TOLERANCE = 1e-4


def _build_grid_histogram(
    points: DataFrame, feature_cols: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and count of the points in each non-empty grid cell."""
    num_bins = int(_MAX_CELLS ** (1 / len(feature_cols))) - 1
    cells = points.groupBy(*(floor(F.col(col) * num_bins) for col in feature_cols))
    histogram = np.array(
        sorted(cells.agg(*map(avg, feature_cols), count("*")).collect()), ndmin=2
    )
    return histogram[:, len(feature_cols) : -1], histogram[:, -1:].ravel()


def _init_centroids(cells: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the lowest-inertia centroids from several k-means++ runs on the weighted cells."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None] - centroids) ** 2).sum(axis=2)

    def fit_once() -> np.ndarray:
        seed_indices, sampling_weights = [], weights
        while len(seed_indices) < min(k, len(cells)):
            seed_indices.append(
                rng.choice(len(cells), p=sampling_weights / sampling_weights.sum())
            )
            sampling_weights = weights * squared_distances(cells[seed_indices]).min(
                axis=1
            )
        centroids = cells[seed_indices]
        for _ in range(_ITERATIONS_PER_INIT):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (fit_once() for _ in range(_NUM_INITS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _nearest_centroid(
    centroids: Sequence[Sequence[float]], feature_cols: Sequence[str]
) -> Column:
    squared_distance_exprs = (
        " + ".join(
            f"pow({col} - {coord}D, 2)"
            for col, coord in zip(feature_cols, centroid, strict=True)
        )
        for centroid in centroids
    )
    distances = array(*map(expr, squared_distance_exprs))
    return array_position(distances, array_min(distances)).cast("int")


def k_means(
    points: DataFrame, feature_cols: Sequence[str], k: int, max_iterations: int = 100
) -> Column:
    """Fit k-means and return an expression for each point's 1-based cluster id.

    Clusters are numbered in descending order of the first feature. ``points`` is read once per
    iteration, so it should be materialized. Logs a warning if the centroids have not converged
    after ``max_iterations``.
    """
    cells, weights = _build_grid_histogram(points, feature_cols)
    if not weights.size:
        return lit(1)
    centroids = sorted(_init_centroids(cells, weights, k).tolist(), reverse=True)
    for _ in range(max_iterations):
        means = (
            points.groupBy(_nearest_centroid(centroids, feature_cols))
            .agg(*map(avg, feature_cols))
            .collect()
        )
        previous = centroids
        centroids = sorted((list(mean[1:]) for mean in means), reverse=True)
        if len(previous) == len(centroids) and np.allclose(
            previous, centroids, rtol=0, atol=_TOLERANCE
        ):
            break
    else:
        log.warning(
            "The centres of k-means hadn't settled after %d iterations", max_iterations
        )
    return _nearest_centroid(centroids, feature_cols)
