"""Document-level text quality statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from exemptlake.llm.arrays import RaggedArray
from exemptlake.llm.texts import hash_ngrams, split_lines, split_words, utf8_bytes

# Byte classes whose fractions are measured. All other bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "non_ascii": bytes(range(0x80, 0x100)),
    "spaces": string.whitespace.encode(),
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
_SHORT_WORD_BYTES = 3

STATISTICS = (
    *_BYTE_CLASSES,
    "symbols",
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
    "unfinished_lines",
    "words",
    "bytes_per_word",
    "words_per_line",
)


def _count_byte_classes(texts: RaggedArray) -> np.ndarray:
    class_lookup = np.full(256, len(_BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        class_lookup[list(class_bytes)] = class_id
    class_ids = np.split(class_lookup[texts.values], texts.bounds[1:-1])
    return np.array(
        [np.bincount(ids, minlength=len(_BYTE_CLASSES) + 1) for ids in class_ids]
    ).T


def _share(items: RaggedArray, mask: np.ndarray) -> np.ndarray:
    return items.sum_of(mask) / np.maximum(items.sizes, 1)


def _fraction_equal_to_previous(
    hashes: RaggedArray, *, in_sorted_order: bool
) -> np.ndarray:
    keys = (hashes.owners.view(np.uint64) << 40) | (hashes.values >> 24) | 1
    keys = np.sort(keys) if in_sorted_order else keys
    return _share(hashes, np.diff(keys, prepend=np.uint64(0)) == 0)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text: square roots of fractions, then logs of sizes."""
    data = utf8_bytes(texts)
    words = split_words(data)
    lines = split_lines(data)
    hash_arrays = (words.hashes, hash_ngrams(words.hashes, 3), lines.hashes)
    fractions = [
        *(_count_byte_classes(data) / data.sizes),
        _share(words.hashes, words.ends - words.starts <= _SHORT_WORD_BYTES),
        _fraction_equal_to_previous(words.hashes, in_sorted_order=False),
        *(
            _fraction_equal_to_previous(hashes, in_sorted_order=True)
            for hashes in hash_arrays
        ),
        _share(lines.hashes, ~np.isin(data.values[lines.ends - 1], list(b'.!?"'))),
    ]
    word_counts = words.hashes.sizes + 1
    sizes = [
        word_counts,
        data.sizes / word_counts,
        word_counts / (lines.hashes.sizes + 1),
    ]
    return np.vstack([np.sqrt(fractions), np.log(sizes)]).T
