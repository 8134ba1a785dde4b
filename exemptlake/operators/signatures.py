"""Prefix-filter and MinHash signatures, used as join keys to find similar token sets.

Both schemes take sets with ``hashes`` (56-bit token hashes) and ``size`` columns. Both return an
index and a probe DataFrame with a ``signature`` column: the smaller set of a similar pair is found
on the index side and the larger on the probe side.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from exemptlake.session import materialize

# Prevents floating-point error from rounding a bound such as 0.7 * 10 up to the next integer.
TOLERANCE = 1e-9

# Sets up to this size are indexed by token pairs. Larger sets would produce too many pairs and
# are indexed by single tokens.
_MAX_SIZE_FOR_PAIRS = 64
# Number of hash buckets for token frequencies, small enough to serialize with each task.
_FREQUENCY_BUCKETS = 16_384
# Number of MinHash values per band.
BAND_WIDTH = 8


def prefix_signatures(sets: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Generate prefix-filter signatures such that every similar pair shares at least one.

    With tokens sorted by ascending frequency, two similar sets must share two tokens in their
    prefixes. See Bayardo, Ma and Srikant, "Scaling up all pairs similarity search" (2007),
    and Wang et al., "Local similarity search for unstructured text" (2016).
    """
    sets = materialize(
        sets.withColumn("codes", _sort_tokens_by_frequency(sets)).drop("hashes")
    )
    size = col("size")
    index_by_pairs = (size * threshold > 1) & (size <= _MAX_SIZE_FOR_PAIRS)
    # The larger set probes every signature type that a match of a feasible size could be indexed by.
    min_match_size = size * threshold - TOLERANCE
    probe_by_pairs = min_match_size <= _MAX_SIZE_FOR_PAIRS
    probe_by_singles = (min_match_size * threshold <= 1) | (size > _MAX_SIZE_FOR_PAIRS)
    return (
        _explode_prefix_tokens(
            sets, 2 * threshold / (1 + threshold), index_by_pairs, ~index_by_pairs
        ),
        _explode_prefix_tokens(sets, threshold, probe_by_pairs, probe_by_singles),
    )


def _sort_tokens_by_frequency(sets: DataFrame) -> Column:
    """Sort each set's hashes after packing the token's log frequency into the top byte.

    Frequencies can be approximate, since any consistent global order keeps the search exact.
    """
    bucket_expr = f"int(token % {_FREQUENCY_BUCKETS})"
    tokens = sets.select(explode("hashes").alias("token"))
    log_freqs = dict(
        tokens.groupBy(expr(bucket_expr)).agg(expr("int(2 * log2(count(*)))")).collect()
    )
    log_freq_array = [log_freqs.get(index, 0) for index in range(_FREQUENCY_BUCKETS)]
    log_freq_expr = f"from_json('{log_freq_array}', 'array<bigint>')[{bucket_expr}]"
    return expr(
        f"sort_array(transform(hashes, token -> shiftleft({log_freq_expr}, 56) | token))"
    )


def _explode_prefix_tokens(
    sets: DataFrame, min_overlap: float, use_pairs: Column, use_singles: Column
) -> DataFrame:
    """Emit signatures for prefix token pairs where ``use_pairs``, and tokens where ``use_singles``.

    A set that shares at least the fraction ``min_overlap`` of its tokens has at most
    ``max_unmatched`` other tokens. A prefix one token longer than that contains the first shared
    token, and a prefix two tokens longer contains the first two.
    """
    max_unmatched = col("size") - ceil(col("size") * min_overlap - TOLERANCE).cast(
        "int"
    )
    max_second_index = when(
        use_pairs, least(max_unmatched + 1, col("size") - 1)
    ).otherwise(col("first"))
    return (
        sets.withColumn("first", explode(sequence(lit(0), max_unmatched)))
        .withColumn("second", explode(sequence("first", max_second_index)))
        .filter(use_singles | (col("first") < col("second")))
        .withColumn("signature", expr("xxhash64(codes[first], codes[second])"))
    )


def minhash_signatures(
    sets: DataFrame, threshold: float, miss_rate: float, width: int = BAND_WIDTH
) -> tuple[DataFrame, DataFrame]:
    """Generate MinHash LSH signatures with a false negative rate of ``miss_rate`` at ``threshold``.

    ``threshold`` must be below 1. Two sets have the same minimum token under a random permutation
    with probability equal to their similarity, and a signature is a band of ``width`` such values.
    Wider bands produce fewer false positives, but more bands are needed. Whether two sets share a
    signature is independent of all other sets.
    """
    num_bands = math.ceil(math.log(miss_rate) / math.log(1 - threshold**width))
    # Multiplying by an odd number modulo 2^64 permutes the hashes.
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, width), dtype=np.uint64
        )
        | 1
    )

    @arrow_udf("array<bigint>")
    def band_keys(hashes: pa.Array) -> pa.Array:
        tokens = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        keys = [
            sum(np.minimum.reduceat(tokens * multiplier, starts) for multiplier in band)
            for band in multipliers
        ]
        flat_keys = np.column_stack(keys).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, flat_keys.size + 1, num_bands), flat_keys
        )

    banded_df = materialize(sets.withColumn("keys", band_keys("hashes")).drop("hashes"))
    signatures_df = banded_df.withColumn("signature", explode("keys"))
    return signatures_df, signatures_df
