"""Tests that shards are complete, balanced, stratified by source and deterministic."""

import zlib
from collections import Counter

import pyarrow.parquet as pq

from exemptlake.llm import queries
from exemptlake.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents
from tests.support import read_input_rows


def assert_balanced_and_contiguous(rows, num_shards):
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) <= min(map(len, slots)) + 1
    )


def test_shards_are_stratified_regardless_of_partitioning(spark):
    sizes = Counter({"hot": 700, "b": 211, "c": 70, None: 21, "rare": 1})
    docs = spark.createDataFrame(
        [(n, "", s) for n, s in enumerate(sizes.elements())], DOCUMENT_SCHEMA
    )
    rows = sorted(assign_shards(docs, 7).collect())
    assert_balanced_and_contiguous(rows, 7)
    counts = Counter((row.shard, row.source) for row in rows)
    assert all(
        abs(counts[n, source] - sizes[source] / 7) < 2
        for n in range(7)
        for source in sizes
    )
    assert sorted(assign_shards(docs.repartition(3), 7).collect()) == rows
    assert sorted(assign_shards(docs, 7, seed=1).collect()) != rows


def test_edge_case_documents_round_trip_through_shard_files(odd_docs, tmp_path):
    write_shards(assign_shards(odd_docs, 4), str(tmp_path / "shards"))
    written_rows = []
    for shard in range(4):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows += [
            (row["doc_id"], row["text"], row["source"], row["rank"]) for row in rows
        ]
    assert Counter(written_rows) == Counter(
        (*row, "extra") for row in edge_case_documents()
    )


def test_sample_sizes_and_checksums(spark, sample):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_input_rows(sample, "documents")
    }
    rows = queries.sharded_documents(spark, sample).collect()
    assert_balanced_and_contiguous(rows, 16)
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


def test_fewer_documents_than_shards(odd_docs, no_docs):
    assert_balanced_and_contiguous(assign_shards(odd_docs, 50).collect(), 50)
    assert assign_shards(no_docs, 4).count() == 0
