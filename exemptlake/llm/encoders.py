"""Batch encoding of texts to token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from exemptlake.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges
from exemptlake.llm.texts import (
    Spans,
    build_hashed_spans,
    is_space,
    find_span_bounds,
    utf8_bytes,
)

TOKEN_TYPE = np.dtype("<u4")

# Each worker's word cache uses 64 MB for the hash table and up to 64 MB for token ids.
_WORD_SLOTS = 1 << 22
_REMEMBERED_IDS = 1 << 24
_CACHE_SLOT_DTYPE = np.dtype(
    [("hash", np.uint64), ("start", np.int32), ("size", np.int32)]
)

_LATIN_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PROBE_TEXT = f" It's One  test,\tof 12\r\n\nWords. .\x0b\x0c ¿Él? {_LATIN_LETTERS}"


def _to_ragged_array(token_ids: list[list[int]]) -> RaggedArray:
    sizes = np.fromiter(map(len, token_ids), np.int64)
    return RaggedArray(
        np.fromiter(chain.from_iterable(token_ids), TOKEN_TYPE), sizes_to_offsets(sizes)
    )


class Encoder:
    """Encodes full texts with any tokenizer, loaded lazily, without adding special tokens."""

    def __init__(self, tokenizer_path: str) -> None:
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        return _to_ragged_array(list(map(self._ids_of, texts.to_pylist())))


class _WordCache:
    """Direct-mapped cache from word hash to token ids. A slot collision evicts the old entry."""

    def __init__(self) -> None:
        self.slots = np.zeros(_WORD_SLOTS, _CACHE_SLOT_DTYPE)
        self.ids = np.zeros(_REMEMBERED_IDS, TOKEN_TYPE)
        self.used = 0

    def entries_for(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entry in each hash's slot. It is a hit only if the stored hash matches."""
        return self.slots.take((hashes & (_WORD_SLOTS - 1)).view(np.int64))

    def add(self, hashes: np.ndarray, encoded: RaggedArray) -> np.ndarray:
        """Cache the encoded words and return their entries."""
        columns = [hashes, self.used + encoded.bounds[:-1], encoded.sizes]
        entries = np.rec.fromarrays(columns, _CACHE_SLOT_DTYPE)
        end = self.used + len(encoded.values)
        if end > len(self.ids):
            self.ids = np.resize(self.ids, end)
        self.ids[self.used : end], self.used = encoded.values, end
        self.slots[hashes & (_WORD_SLOTS - 1)] = entries
        return entries


def _is_between(codes: np.ndarray, min_char: str, max_char: str) -> np.ndarray:
    return (codes >= ord(min_char)) & (codes <= ord(max_char))


def _split_normalized_words(texts: pa.Array) -> tuple[bytes, Spans]:
    """Split into words, lowercasing initial capitals and splitting off a trailing period or comma.

    Both changes apply only next to a lowercase ASCII letter, so Unicode rules are unaffected.
    """
    original = utf8_bytes(texts)
    data = original.values.copy()
    starts, ends = find_span_bounds(is_space(data))
    is_capitalized = _is_between(data[starts], "A", "Z") & _is_between(
        data[starts + 1], "a", "z"
    )
    data[starts[is_capitalized]] += ord("a") - ord("A")
    has_trailing_punct = np.isin(data[ends - 1], list(b".,")) & _is_between(
        data[ends - 2], "a", "z"
    )
    punct_offsets = ends[has_trailing_punct] - 1
    bounds = (
        np.sort(np.concatenate([offsets, punct_offsets]), kind="stable")
        for offsets in (starts, ends)
    )
    return data.tobytes(), build_hashed_spans(
        RaggedArray(data, original.bounds), *bounds
    )


class CachedWordEncoder(Encoder):
    """A much faster equivalent of ``Encoder`` for tokenizers that ignore case and whitespace.

    These tokenizers encode each word and punctuation mark independently, so most words can be
    served from a cache. Other tokenizers are rejected by comparing both encodings of a probe text.
    """

    @cached_property
    def _is_suitable(self) -> bool:
        if None in (self._tokenizer.normalizer, self._tokenizer.pre_tokenizer):
            return False
        return self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ).values.tolist() == self._ids_of(_PROBE_TEXT)

    @cached_property
    def _memory(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _letter_forms(self) -> dict[int, str]:
        """Translation table from each Latin letter to its normalized, pre-tokenized form."""
        normalized = map(self._tokenizer.normalizer.normalize_str, _LATIN_LETTERS)
        normalized = (
            self._tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in normalized
        )
        return dict(zip(map(ord, _LATIN_LETTERS), normalized, strict=True))

    def _encode_words(self, words: list[str]) -> RaggedArray:
        """Encode words. As a fast path, all-Latin words go directly to the tokenizer's model."""
        is_latin = re.compile(f"[{_LATIN_LETTERS}]+").fullmatch
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._letter_forms

        def encode_word(word: str) -> list[int]:
            if is_latin(word):
                return [
                    token.id for token in tokenize(word.translate(translation_table))
                ]
            return self._ids_of(word)

        return _to_ragged_array(list(map(encode_word, words)))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._is_suitable:
            raise ValueError(
                "This tokenizer's ids depend on case or white space; use Encoder"
            )
        return self._encode_by_word(texts)

    def _encode_by_word(self, texts: pa.Array) -> RaggedArray:
        if self._memory.used >= _REMEMBERED_IDS:
            self._memory = _WordCache()
        data, words = _split_normalized_words(texts)
        hashes = words.hashes.values
        entries = self._memory.entries_for(hashes)

        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_idx, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        starts = words.starts[misses[first_idx]].tolist()
        ends = words.ends[misses[first_idx]].tolist()
        new_words = [
            data[start:end].decode() for start, end in zip(starts, ends, strict=True)
        ]
        entries[misses] = self._memory.add(new_hashes, self._encode_words(new_words))[
            inverse
        ]

        token_ids = self._memory.ids[concat_ranges(entries["start"], entries["size"])]
        return RaggedArray(
            token_ids, sizes_to_offsets(entries["size"])[words.hashes.bounds]
        )
