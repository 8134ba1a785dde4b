"""Quality classifier using kernel ridge regression on text statistics, with calibrated output.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, 2007), so training reduces
to one fixed-size linear system whose terms are summed across partitions. Isotonic regression then
maps ridge scores to probabilities. It is fitted to leave-one-out scores, which have a closed form
for ridge regression, so calibration reflects out-of-sample error without needing a holdout set.

Scores depend only on the text, and null text is treated as empty. If the training set has a single
class, every score equals that label. If the training set is empty, every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    pmod,
    stddev_pop,
    xxhash64,
)

from exemptlake.functions.columns import ColumnOrName, coalesce_zero
from exemptlake.llm.arrays import to_lists, to_matrix
from exemptlake.llm.labelled import score_column
from exemptlake.llm.text_statistics import STATISTICS, text_statistics
from exemptlake.llm.texts import iter_chunks
from exemptlake.session import materialize

# A fixed partition count keeps the summation order deterministic, so reruns are reproducible.
_NUM_PARTITIONS = 32
# Prevents a statistic that is nearly constant in training from inflating distances to other texts.
_MIN_STDDEV = 0.05
_MAX_DEVIATIONS = 6.0
# Ridge scores are clipped to this range and calibrated in bins of width 0.001.
_CALIBRATED_RANGE = (-1.0, 2.0)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features of standardized statistics, plus a bias term."""

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Map statistics to feature rows whose inner products approximate the kernel plus 1."""
        z_scores = (statistics - self.means) / self.spreads
        clipped = z_scores.clip(-_MAX_DEVIATIONS, _MAX_DEVIATIONS)
        cosines = np.cos(clipped @ self.frequencies + self.phases) * np.sqrt(
            2 / len(self.phases)
        )
        return np.column_stack([cosines, np.ones(len(cosines))])


@dataclass(frozen=True)
class QualityModel:
    """A fitted ridge model with a calibration curve mapping ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        ridge_scores = (self.features(text_statistics(texts)) * self.weights).sum(
            axis=1
        )
        return np.interp(ridge_scores, self.scores, self.probabilities).clip(0, 1)

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the probability of label 1 as a column. Requires no shuffle."""
        return score_column(self.score_texts, text)


def _compute_statistics(examples: DataFrame) -> DataFrame:
    """Compute text ``statistics`` for each example, deduplicated by ``id`` and ``label``."""

    @arrow_udf("array<double>")
    def extract_statistics(texts: pa.Array) -> pa.Array:
        return to_lists(
            np.vstack([text_statistics(chunk) for _, chunk in iter_chunks(texts)])
        )

    stats_df = examples.select(
        "id", "label", extract_statistics("text").alias("statistics")
    )
    return materialize(
        stats_df.groupBy("id", "label").agg(F.max("statistics").alias("statistics"))
    )


def _sample_fourier_features(
    stats_df: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    moments = (
        array(*(coalesce_zero(agg(c)) for c in columns)) for agg in (avg, stddev_pop)
    )
    # Round so that Spark's floating-point summation order does not affect the model.
    means, stddevs = np.round(stats_df.agg(*moments).first(), 4)
    rng = np.random.default_rng(seed)
    frequencies = rng.normal(0, 1 / bandwidth, (len(STATISTICS), n_features))
    phases = rng.uniform(0, 2 * np.pi, n_features)
    return FourierFeatures(means, np.maximum(stddevs, _MIN_STDDEV), frequencies, phases)


def _normal_equations(stats_df: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return the augmented matrix ``[Z^T Z | Z^T y]`` for features Z and labels y."""
    feature_dim = len(features.phases) + 1

    def sum_examples(partition: pa.Table) -> pa.Table:
        total = 0
        for batch in partition.sort_by("id").to_batches(4096):
            design_matrix = features(to_matrix(batch["statistics"]))
            total += design_matrix.T @ np.column_stack([design_matrix, batch["label"]])
        partition_ids = pa.repeat(partition["part"][0], feature_dim)
        return pa.table(
            {
                "part": partition_ids,
                "row": np.arange(feature_dim),
                "sums": to_lists(total),
            }
        )

    def sum_partitions(partial_sums: pa.Table) -> pa.Table:
        total = to_matrix(partial_sums.sort_by("part")["sums"]).sum(
            axis=0, keepdims=True
        )
        return pa.table({"row": partial_sums["row"][:1], "sums": to_lists(total)})

    matrix_rows = (
        stats_df.withColumn("part", pmod(xxhash64("id"), _NUM_PARTITIONS))
        .groupBy("part")
        .applyInArrow(sum_examples, "part bigint, row bigint, sums array<double>")
        .groupBy("row")
        .applyInArrow(sum_partitions, "row bigint, sums array<double>")
    )
    equations = np.zeros((feature_dim, feature_dim + 1))
    for row_index, sums in matrix_rows.collect():
        equations[row_index] = sums
    return equations


def _calibrate(
    stats_df: DataFrame,
    features: FourierFeatures,
    gram_inverse: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic curve from leave-one-out ridge scores to labels and return its knots."""

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design_matrix = features(to_matrix(statistics))
        leverage = ((design_matrix @ gram_inverse) * design_matrix).sum(axis=1)
        scores = (design_matrix @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(scores.clip(*_CALIBRATED_RANGE).round(3))

    bins = (
        stats_df.select(
            "label", score_leave_one_out("statistics", "label").alias("score")
        )
        .groupBy("score")
        .agg(avg("label").alias("label"), count("*").alias("examples"))
    )
    calibrator = IsotonicRegression(featuresCol="score", weightCol="examples").fit(bins)
    return calibrator.boundaries.toArray(), calibrator.predictions.toArray()


def fit_quality_model(
    examples: DataFrame,
    *,
    n_features: int = 256,
    bandwidth: float = 8.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``sample_labelled_texts`` output. ``bandwidth`` is in standard deviations."""
    stats_df = _compute_statistics(examples)
    features = _sample_fourier_features(stats_df, n_features, bandwidth, seed)
    equations = _normal_equations(stats_df, features)
    # Avoid ``inv``: its LU factorization can hang with threaded BLAS in a process that has forked.
    gram_inverse = np.linalg.pinv(
        equations[:, :-1] + ridge * np.eye(len(equations)), hermitian=True
    )
    weights = gram_inverse @ equations[:, -1]
    if not equations.any():
        return QualityModel(features, weights, np.zeros(1), np.full(1, 0.5))
    return QualityModel(
        features, weights, *_calibrate(stats_df, features, gram_inverse, weights)
    )
