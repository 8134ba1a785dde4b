"""Task-local operations on word shingle sets: construction, MinHash sampling and intersection."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exemptlake.llm.arrays import RaggedArray, sizes_to_offsets, distinct, splitmix64
from exemptlake.llm.texts import iter_chunks, hash_ngrams, split_words, utf8_bytes

# Number of shared elements per matrix multiplication when computing intersection sizes.
_COLUMN_BATCH_SIZE = 4096


def compute_shingles(texts: pa.Array, width: int) -> RaggedArray:
    """Hash every lowercased ``width``-word n-gram in each text, keeping duplicates."""
    return hash_ngrams(split_words(utf8_bytes(pc.utf8_lower(texts))).hashes, width)


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the distinct shingles of each text. Requires at least one text."""
    sets = []
    for _, chunk in iter_chunks(texts):
        shingles = compute_shingles(chunk, width)
        sets += map(distinct, np.split(shingles.values, shingles.bounds[1:-1]))
    return RaggedArray(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))


def compute_fingerprints(shingles: RaggedArray) -> np.ndarray:
    """Return two 64-bit hashes per text, which match for texts with the same shingles."""
    sums = [
        shingles.sum_of(shingles.values),
        shingles.sum_of(splitmix64(shingles.values)),
    ]
    return np.column_stack(sums).view(np.int64)


def compute_minhash_tokens(
    shingles: RaggedArray, num_hashes: int, seed: int
) -> np.ndarray:
    """Return ``num_hashes`` MinHash tokens per non-empty set, each truncated to 32 bits.

    For each permutation, two sets share a token with probability equal to their Jaccard similarity.
    """
    multipliers = (
        np.random.default_rng(seed).integers(0, 2**64, num_hashes, np.uint64) | 1
    )
    starts = shingles.bounds[:-1]
    min_hashes = [
        np.minimum.reduceat(shingles.values * multiplier, starts)
        for multiplier in multipliers
    ]
    return np.column_stack(min_hashes).astype(np.int32)


def intersection_sizes(sets: RaggedArray, left: slice, right: slice) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets."""
    sort_indices = np.argsort(sets.values)
    elements = sets.values[sort_indices]
    set_indices = sets.owners[sort_indices]
    is_first = np.diff(elements, prepend=~elements[:1]) != 0
    is_shared = ~(is_first & np.roll(is_first, -1))
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_first[is_shared]) - 1
    counts = np.zeros((left.stop - left.start, right.stop - right.start), np.int64)
    for batch_start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(
            *np.searchsorted(columns, [batch_start, batch_start + _COLUMN_BATCH_SIZE])
        )
        incidence_matrix = np.zeros(
            (len(sets), columns[batch][-1] + 1 - batch_start), np.float32
        )
        incidence_matrix[set_indices[batch], columns[batch] - batch_start] = 1
        counts += (incidence_matrix[left] @ incidence_matrix[right].T).astype(np.int64)
    return counts
