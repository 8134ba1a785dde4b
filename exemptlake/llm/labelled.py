"""Shared text classifier helpers for sampling training examples and scoring text columns."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from exemptlake.functions.columns import ColumnOrName
from exemptlake.llm.texts import iter_chunks
from exemptlake.operators.joins import broadcast_if_few


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    *,
    max_examples: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sample up to ``max_examples`` ids by hash and return ``id``, ``text`` and binary ``label``.

    Labels other than 0 or 1 and labels with no matching document are ignored. Multiple labels for
    an id are resolved by majority vote, and ties are dropped. Duplicate documents produce duplicate
    rows.
    """
    votes = labels.select(col(id_column).alias("id"), col(label_column).cast("double"))
    sampled_labels = (
        votes.toDF("id", "vote")
        .filter("id IS NOT NULL AND vote IN (0, 1)")
        .groupBy("id")
        .agg(avg("vote").alias("share"))
        .filter("share <> 0.5")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
        .select("id", F.round("share").alias("label"))
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    return texts.join(broadcast_if_few(sampled_labels, max_examples), "id")


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: ColumnOrName
) -> Column:
    """Score a text column by applying ``score_fn`` to small batches of rows, without a shuffle."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *(score_fn(chunk) for _, chunk in iter_chunks(texts))])
        )

    # Mark as nondeterministic, or Spark runs the UDF twice when the score is filtered and selected.
    return score_texts.asNondeterministic()(text)
