"""Vectorized 64-bit hashing of words and word n-grams over batches of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from exemptlake.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    splitmix64,
    concat_ranges,
)

# Intermediate arrays are tens of times larger than the input text and should fit in the CPU cache.
_CHUNK_BYTES = 1 << 19


def iter_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive (row slice, chunk) pairs without splitting a text. Nulls become empty."""
    texts = texts.cast(pa.string()).fill_null("")
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy() + 1) // _CHUNK_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    for start, end in pairwise(boundaries.tolist()):
        yield slice(start, end), texts[start:end]


def utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text with a newline appended."""
    terminated = pc.binary_join_element_wise(texts, "", "\n")
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return RaggedArray(
        np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
    )


def is_space(codes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes or code points that are ASCII whitespace."""
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


@dataclass(frozen=True)
class Spans:
    """Start and end offsets of byte spans, with their hashes grouped by text."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: RaggedArray


def find_span_bounds(is_separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans between separators. The last byte must be a separator."""
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    return boundaries[::2], boundaries[1::2]


def build_hashed_spans(
    texts: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> Spans:
    """Hash ordered, non-empty spans of the result of ``utf8_bytes``."""
    hashes = _hash_spans(texts.values, starts, ends)
    return Spans(
        starts, ends, RaggedArray(hashes, np.searchsorted(starts, texts.bounds))
    )


def split_lines(texts: RaggedArray) -> Spans:
    """Split texts on line breaks into non-empty hashed spans."""
    return build_hashed_spans(
        texts, *find_span_bounds((texts.values == 0x0A) | (texts.values == 0x0D))
    )


def split_words(texts: RaggedArray) -> Spans:
    """Split texts on ASCII whitespace into non-empty hashed spans."""
    return build_hashed_spans(texts, *find_span_bounds(is_space(texts.values)))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each 8-byte block with its distance from the span's end, then sum per span."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - offsets).view(np.uint64)
    block_values = uint64_windows[offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    block_hashes = splitmix64(splitmix64(block_values) + remaining_bytes)
    return RaggedArray(block_hashes, sizes_to_offsets(block_counts)).sum_of(
        block_hashes
    )


def hash_ngrams(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each n-gram of ``width`` words. A shorter text yields one, or none if it has no words."""
    word_counts = words.sizes
    starts = words.bounds[:-1] + (width - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (width - 1) * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = words.values
    hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for shift in range(width):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    counts = np.maximum(word_counts - (width - 1), word_counts > 0)
    return RaggedArray(
        splitmix64(hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )
