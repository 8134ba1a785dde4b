"""Tests that tokens round-trip through packed sequences and packing plans are near-optimal."""

import bisect
import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from exemptlake.llm import encoders, queries
from exemptlake.llm.encoders import Encoder, CachedWordEncoder
from exemptlake.llm.packing import assemble_sequences, pack_pieces
from exemptlake.llm.packing_plan import (
    find_best_configurations,
    plan_sequences,
    solve_fractional,
)
from exemptlake.llm.tokens import tokenize_into_pieces
from tests.llm.corpus import edge_case_documents, random_prose
from tests.support import read_input_rows


def tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_pieces(rows, path, capacity):
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, piece_index, start, len(piece), piece.tobytes()


def validate_and_count_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def build_and_validate_plan(demand):
    plan = plan_sequences(demand)
    packed_counts = np.zeros_like(demand)
    for configuration, num_sequences in plan.items():
        assert sum(length * count for length, count in configuration) < len(demand)
        for length, count in configuration:
            packed_counts[length] += count * num_sequences
    assert packed_counts.tolist() == demand.tolist()
    return plan


@pytest.mark.parametrize(
    ("encoder", "file"),
    [(CachedWordEncoder, queries.TOKENIZER_FILE), (Encoder, "byte_bpe_50k.json")],
)
def test_edge_case_documents_round_trip(odd_docs, encoder, file):
    packed_df = pack_pieces(
        tokenize_into_pieces(odd_docs, encoder(tokenizer_path(file)), 256, 0), 256
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    rows = packed_df.collect()
    unpacked = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in rows
    )
    assert unpacked == Counter(
        expected_pieces(edge_case_documents(), tokenizer_path(file), 256)
    )
    assert validate_and_count_sequences(rows, 256) == len(sequences)


def test_sample_packing_is_within_half_a_percent_of_lower_bound(spark, sample):
    docs = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample, "documents")
    ]
    expected = expected_pieces(docs, tokenizer_path(), 2048)
    pieces = [(*piece, zlib.crc32(token_bytes)) for *piece, token_bytes in expected]
    rows = queries.packed_documents(spark, sample).collect()
    assert sorted(row[:5] for row in rows) == sorted(pieces)
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.005 * sum(row.length for row in rows) / 2048
    )


def test_word_cache_handles_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(encoders, "_WORD_SLOTS", 64)
    monkeypatch.setattr(encoders, "_REMEMBERED_IDS", 500)
    cached = CachedWordEncoder(tokenizer_path())
    baseline = Encoder(tokenizer_path())
    for seed in range(20):
        texts = pa.array([random_prose(seed, 5 * seed), "", random_prose(0, 30)])
        assert (
            cached.encode(texts).values.tolist()
            == baseline.encode(texts).values.tolist()
        )


def test_cached_word_encoder_matches_base_encoder():
    rng = random.Random(0)
    fragments = [*"IJEsta..,,'!  \n1ÉßÿİΣ×\u0301\u0307\u030c\xa0\x1c\x85"]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = pa.array("".join(rng.choices(fragments, k=12)) for _ in range(20_000))
    cached, baseline = (
        encoder(tokenizer_path()).encode(texts)
        for encoder in (CachedWordEncoder, Encoder)
    )
    assert np.array_equal(cached.values, baseline.values) and np.array_equal(
        cached.bounds, baseline.bounds
    )


def test_cached_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        CachedWordEncoder(tokenizer_path("byte_bpe_50k.json")).encode(
            pa.array(["text"])
        )


def test_knapsack_finds_optimal_configuration():
    lengths = np.array([3, 5, 7, 11])
    demand = np.zeros(25, int)
    demand[lengths] = [2, 9, 1, 2]
    for prices in np.random.default_rng(0).random((20, 25)):
        candidates = product(*(range(count + 1) for count in demand[lengths]))
        optimum = max(
            prices[lengths] @ counts for counts in candidates if lengths @ counts <= 24
        )
        configs = find_best_configurations(lengths, demand, prices)
        values = [
            sum(prices[length] * count for length, count in config)
            for config in configs
        ]
        assert max(values) == pytest.approx(optimum)


def test_linear_program_is_near_optimal_on_best_fit_worst_case():
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * 10**10
    assert sum(solve_fractional(demand).values()) == pytest.approx(9e10, rel=0.02)
    assert build_and_validate_plan(demand).total() <= 9.01e10


@pytest.mark.parametrize(
    ("least", "most", "saving"), [(300, 900, 0.02), (1, 2048, -0.002)]
)
def test_plan_is_competitive_with_best_fit_decreasing(least, most, saving):
    lengths = np.random.default_rng(0).integers(least, most + 1, 5000)
    plan = build_and_validate_plan(np.bincount(lengths, minlength=2049))
    assert plan.total() <= (1 - saving) * best_fit_decreasing(lengths, 2048)


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(spark.createDataFrame([(9,), (None,), (8,)], "length int"), 8)


def test_empty_input_returns_no_rows(no_docs):
    assert queries.build_packing_manifest(no_docs).count() == 0
