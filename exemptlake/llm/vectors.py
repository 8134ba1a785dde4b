"""Prepare embeddings and compute deterministic dot products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

# A conservative bound on the rounding error in matrix products of unit vectors.
ROUNDING_TOLERANCE = 1e-9
_PAIR_BATCH_SIZE = 8192


def prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, *extra_columns: str
) -> DataFrame:
    """Return one ``vector`` per integer ``id``, with ``extra_columns`` in the struct ``more``.

    A vector that is empty, zero, or has a null or non-finite component becomes null. Rows with a
    null id are dropped, since results could not reference them. Rows are deduplicated by id,
    keeping the lexicographically greatest valid vector.
    """
    extra_struct = struct(
        *(col(name).alias(f"_{i}") for i, name in enumerate(extra_columns))
    )
    projected_df = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).alias("vector"),
        extra_struct.alias("more"),
    )
    is_valid = (
        "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
    )
    max_record = expr(
        f"max(struct(IF({is_valid}, vector, NULL) AS vector, more))"
    ).alias("chosen")
    return (
        projected_df.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(max_record)
        .select("id", "chosen.*")
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero rows to unit length in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def rowwise_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows.

    Unlike in matrix multiplication, rounding is independent of row position, so equal vectors tie.
    """
    products = np.empty(len(left_rows))
    for start in range(0, len(products), _PAIR_BATCH_SIZE):
        batch = slice(start, start + _PAIR_BATCH_SIZE)
        products[batch] = (left[left_rows[batch]] * right[right_rows[batch]]).sum(
            axis=1
        )
    return products
