"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes ratios.

A text's features are its distinct character n-grams, each scaled by its log-count ratio between
toxic and clean examples. Regularization is therefore weakest on the n-grams that naive Bayes
already finds discriminative (Wang and Manning, "Baselines and bigrams", 2012). Character n-grams
need no tokenizer or word list, and generalize to unseen inflections of a word.

Scores depend only on the text; a null text is scored as an empty one. If no n-gram is selected, as
with single-class or empty training data, every score is the smoothed fraction of toxic examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, log
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from exemptlake.functions.columns import ColumnOrName
from exemptlake.llm.arrays import RaggedArray, distinct
from exemptlake.llm.labelled import score_column
from exemptlake.llm.texts import iter_chunks, is_space
from exemptlake.session import scratch_tables

_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_BLOCK = 1 << 16
# Long texts are hashed this many characters at a time.
_WINDOW = 1 << 17
# Each task sends a full gradient on every training iteration, so partitions should be large.
_EXAMPLES_PER_TASK = 50_000


def _hashed_ngrams(
    texts: pa.Array, orders: Sequence[int], bucket_mask: np.ndarray | None
) -> RaggedArray:
    """Return each text's distinct n-gram hash buckets, filtered by ``bucket_mask`` if given.

    Texts are lowercased and padded with a space on each side. ASCII whitespace becomes spaces.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    codes = np.frombuffer("".join(padded.to_pylist()).encode("utf-32-le"), np.uint32)
    text_rows = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    key_chunks = [np.empty(0, np.int64)]
    for start in range(0, len(codes), _WINDOW):
        window = slice(start, start + _WINDOW + max(orders) - 1)
        chars = np.where(is_space(codes[window]), 0x20, codes[window]).astype(np.uint64)
        window_rows = text_rows[window]
        hashes = np.ones(len(chars) + 1, np.uint64)
        for order in range(1, min(max(orders), len(chars)) + 1):
            hashes = (hashes[:-1] + chars[order - 1 :]) * np.uint64(0x9E3779B97F4A7C15)
            if order in orders:
                buckets = (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
                in_text = window_rows[: len(hashes)] == window_rows[order - 1 :]
                indices = np.flatnonzero(
                    in_text if bucket_mask is None else in_text & bucket_mask[buckets]
                )
                key_chunks.append(
                    window_rows[indices].astype(np.int64) * _NUM_BUCKETS
                    + buckets[indices]
                )
        if sum(map(len, key_chunks[1:])) > _NUM_BUCKETS:
            key_chunks = [distinct(np.concatenate(key_chunks))]
    keys = distinct(np.concatenate(key_chunks))
    return RaggedArray(
        keys & (_NUM_BUCKETS - 1),
        keys.searchsorted(np.arange(len(texts) + 1) * _NUM_BUCKETS),
    )


@dataclass(frozen=True)
class Vocabulary:
    """A model's n-gram vocabulary, stored as sorted hash ``buckets``."""

    orders: Sequence[int]
    buckets: np.ndarray

    @cached_property
    def _is_known(self) -> np.ndarray:
        mask = np.zeros(_NUM_BUCKETS, bool)
        mask[self.buckets] = True
        return mask

    def find(self, texts: pa.Array) -> RaggedArray:
        """Return the vocabulary indices of the n-grams in each text."""
        ngrams = _hashed_ngrams(texts, self.orders, self._is_known)
        return RaggedArray(np.searchsorted(self.buckets, ngrams.values), ngrams.bounds)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a log-odds weight per n-gram: coefficient times log-count ratio."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        indices = self.vocabulary.find(texts)
        logits = self.intercept + np.bincount(
            indices.owners, self.weights[indices.values], len(texts)
        )
        return (1 + np.tanh(logits / 2)) / 2

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return the toxicity probability as a column. No shuffle is required."""
        return score_column(self.score_texts, text)


def _compress_counts(counts: np.ndarray) -> bytes:
    """Byte-transpose and compress count pairs, since all but the lowest bytes are mostly zero."""
    return pa.compress(
        counts.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress_counts(packed: pa.BinaryScalar) -> np.ndarray:
    byte_planes = pa.decompress(packed.as_buffer(), 8 * _BUCKETS_PER_BLOCK, "zstd")
    return np.frombuffer(byte_planes, np.uint8).reshape(8, -1).T.copy().view(np.int32)


def _count_ngrams(examples: DataFrame, orders: Sequence[int]) -> DataFrame:
    """Count the ``clean`` and ``toxic`` examples that contain each n-gram ``bucket``.

    Each task pre-aggregates its counts and emits compressed blocks, a tenth the size of plain rows.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _NUM_BUCKETS, np.int32)
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                ngrams = _hashed_ngrams(chunk, orders, None)
                labels = np.repeat(
                    batch["label"][rows].to_numpy().astype(np.int64), ngrams.sizes
                )
                np.add.at(counts, 2 * ngrams.values + labels, np.int32(1))
        for block_id, block in enumerate(counts.reshape(-1, 2 * _BUCKETS_PER_BLOCK)):
            if block.any():
                yield pa.record_batch(
                    {"block": [block_id], "counts": [_compress_counts(block)]}
                )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        counts = sum(map(_decompress_counts, blocks["counts"]))
        nonzero = np.flatnonzero(counts.any(axis=1))
        offset = blocks["block"][0].as_py() * len(counts)
        return pa.table(
            [offset + nonzero, *counts[nonzero].T], ["bucket", "clean", "toxic"]
        )

    grouped_blocks = examples.mapInArrow(
        count_partition, "block bigint, counts binary"
    ).groupBy("block")
    return grouped_blocks.applyInArrow(
        merge_counts, "bucket bigint, clean int, toxic int"
    )


def _select_features_by_log_ratio(
    counts: DataFrame, min_evidence: float, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top buckets by G statistic, sorted by bucket, and their log-count ratios."""
    total_toxic, total_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    if not total_toxic or not total_clean:
        return np.empty(0, np.int64), np.empty(0)
    toxic = col("toxic")
    clean = col("clean")
    odds = total_toxic / total_clean
    expected_clean = (toxic + clean) / (1 + odds)
    g_statistic = 2 * (
        toxic * log(greatest(toxic, lit(1)) / (expected_clean * odds))
        + clean * log(greatest(clean, lit(1)) / expected_clean)
    )
    # Smooth in proportion to class size so rare n-grams aren't biased toward the minority class.
    log_ratio = log((toxic / odds + 1) / (clean + 1))
    selected = (
        counts.where(g_statistic >= min_evidence)
        .orderBy(desc(g_statistic), "bucket")
        .limit(max_features)
        .select("bucket", log_ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_scaled_features(
    examples: DataFrame, vocabulary: Vocabulary, ratios: np.ndarray
) -> DataFrame:
    """Return each example's ``label`` and sparse ``features`` vector, scaled by ``ratios``."""
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_chunks(batch["text"]):
                indices = vocabulary.find(chunk)
                sparse_fields = {
                    "type": np.zeros(len(chunk), np.int8),
                    "size": np.full(len(chunk), len(ratios), np.int32),
                    "indices": pa.ListArray.from_arrays(indices.bounds, indices.values),
                    "values": pa.ListArray.from_arrays(
                        indices.bounds, ratios[indices.values]
                    ),
                }
                vectors = (
                    pa.record_batch(sparse_fields).to_struct_array().cast(vector_type)
                )
                yield pa.record_batch(
                    {"label": batch["label"][rows], "features": vectors}
                )

    schema = StructType().add("label", "double").add("features", VectorUDT())
    return examples.mapInArrow(vectorize, schema)


def fit_toxicity_model(
    examples: DataFrame,
    *,
    orders: Sequence[int] = (3, 5, 7),
    min_evidence: float = 6.63,
    max_features: int = 100_000,
    penalty: float = 3.0,
    max_iterations: int = 60,
) -> ToxicityModel:
    """Fit the model on every row returned by ``sample_labelled_texts``, where label 1 means toxic.

    An n-gram becomes a feature if the G statistic of its counts reaches ``min_evidence``, which
    defaults to the 1% significance level. Without that test and the elastic-net ``penalty``, noise
    from the thousands of irrelevant n-grams in a long text would outweigh its few toxic words.
    """
    examples = examples.select("label", "text")
    with scratch_tables(examples.sparkSession) as write_scratch:
        counts_df = write_scratch(_count_ngrams(examples, orders))
        buckets, ratios = _select_features_by_log_ratio(
            counts_df, min_evidence, max_features
        )
    vocabulary = Vocabulary(orders, buckets)
    if not len(buckets):
        num_toxic, num_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        return ToxicityModel(
            vocabulary, ratios, math.log((num_toxic + 0.5) / (num_clean + 1))
        )

    # Caching preserves lineage, so partitions on a lost executor can be recomputed.
    training_df = _build_scaled_features(examples, vocabulary, ratios).persist()
    num_rows = training_df.count()
    regression = LogisticRegression(
        regParam=penalty / num_rows,
        elasticNetParam=0.5,
        standardization=False,
        maxIter=max_iterations,
    ).fit(training_df.coalesce(math.ceil(num_rows / _EXAMPLES_PER_TASK)))
    training_df.unpersist()
    weights = regression.coefficients.toArray() * ratios
    pruned_vocabulary = replace(vocabulary, buckets=buckets[weights != 0])
    return ToxicityModel(pruned_vocabulary, weights[weights != 0], regression.intercept)
