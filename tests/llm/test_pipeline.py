"""End-to-end tests of the corpus pipeline on sample documents with injected duplicates."""

from collections import Counter

import corpus_pipeline
from exemptlake.llm import queries
from tests.llm.corpus import DOCUMENT_SCHEMA
from tests.support import read_input_rows


def write_input_tables(spark, sample, docs, folder):
    docs.write.parquet(str(folder / "documents.parquet"))
    queries.read_table(spark, sample, "labels").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_pipeline_applies_every_stage(spark, sample, tmp_path, monkeypatch):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(sample, "documents")
    ]
    labels = {
        row["doc_id"]: (row["quality"], row["toxic"])
        for row in read_input_rows(sample, "labels")
    }
    original = max(
        (row for row in rows if labels.get(row[0]) == (1, 0)), key=lambda r: len(r[1])
    )
    duplicates = [
        (5001, original[1], "copies"),
        (5002, f"{original[1]} One more.", "copies"),
    ]
    docs = spark.createDataFrame(rows + duplicates, DOCUMENT_SCHEMA)
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, input_df, folder):
            assert input_df.columns == docs.columns
            stage_inputs.append(
                Counter(row.doc_id for row in input_df.select("doc_id").collect())
            )
            return stage(spark, input_df, folder)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, sample, docs, tmp_path)
    )

    def retention_rate(before, after, label):
        ids = [doc_id for doc_id in before if labels.get(doc_id) == label]
        return sum(doc_id in after for doc_id in ids) / len(ids)

    raw, high_quality, non_toxic, deduplicated, mixed = stage_inputs
    assert (
        retention_rate(raw, high_quality, (0, 0)) < 0.05
        and retention_rate(raw, high_quality, (1, 0)) > 0.98
    )
    assert (
        retention_rate(high_quality, non_toxic, (1, 1)) < 0.2
        and retention_rate(high_quality, non_toxic, (1, 0)) > 0.98
    )
    assert [non_toxic[n] - deduplicated[n] for n in (original[0], 5001, 5002)] == [
        0,
        1,
        1,
    ]
    assert mixed.keys() <= deduplicated.keys() and set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in packed_df.filter("piece = 0").collect()) == mixed
    )


def test_pipeline_handles_edge_case_documents(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = odd_docs.selectExpr("doc_id", "1 AS quality", "0 AS toxic")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {row.doc_id for row in packed_df.collect()} == {4, 5, 6, 7, 8, 10, None}


def test_empty_input_returns_no_rows(spark, sample, no_docs, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, sample, no_docs, tmp_path)
        ).count()
        == 0
    )
