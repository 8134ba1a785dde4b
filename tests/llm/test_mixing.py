"""Test source mixing against iteratively computed reference targets."""

from collections import Counter
from itertools import accumulate, cycle

from exemptlake.llm import queries
from exemptlake.llm.mixing import mix_sources
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents
from tests.support import read_input_rows


def count_tokens(text):
    return len((text or "").encode().split())


def expected_default_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += count_tokens(text)
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        allocations = {
            name: budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        if not (
            capped_sources := [
                name for name in allocations if allocations[name] > 2 * sizes[name]
            ]
        ):
            return sizes, targets | allocations
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            budget -= targets[name]
            del weights[name]


def assert_reports_every_row(report, rows):
    sizes, targets = expected_default_targets(rows)
    expected = [
        (doc_id, count_tokens(text), sizes[source], round(targets[source], 4))
        for doc_id, text, source in rows
    ]
    assert Counter((*row[:3], round(row.target, 4)) for row in report) == Counter(
        expected
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)


def test_sample_source_totals_are_within_one_document_of_targets(spark, sample):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_input_rows(sample, "documents")
    ]
    report = queries.mixed_documents(spark, sample).collect()
    assert_reports_every_row(report, rows)
    source_by_doc_id = {row[0]: row[2] for row in rows}
    tokens_by_source = Counter()
    for row in report:
        tokens_by_source[source_by_doc_id[row.doc_id]] += row.taken
    for source, target in expected_default_targets(rows)[1].items():
        assert abs(tokens_by_source[source] - target) <= max(
            count_tokens(row[1]) for row in rows if row[2] == source
        )


def test_every_prefix_matches_weights_regardless_of_partitioning(spark):
    rows = [(n, "word " * (1 + n % 5), "aabcd"[n % 500 // 100]) for n in range(1000)]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 3), ("c", 0)], "source string, weight int"
    )

    def collect_mix(df, seed=0):
        mix = mix_sources(df, weights_df, budget_share=0.5, max_epochs=2, seed=seed)
        return mix.documents().orderBy("mix_offset").collect()

    mixed_rows = collect_mix(docs_df)
    tokens_by_source = Counter()
    for row in mixed_rows:
        assert row.mix_offset == tokens_by_source.total()
        assert row.epoch == (row.source == "b" and tokens_by_source["b"] >= 600)
        tokens_by_source[row.source] += count_tokens(row.text)
        assert abs(tokens_by_source["a"] - tokens_by_source["b"] / 3) <= 5
    assert (
        set(tokens_by_source) == {"a", "b"} and 1495 < tokens_by_source.total() <= 1500
    )
    assert (
        collect_mix(docs_df.repartition(3))
        == mixed_rows
        != collect_mix(docs_df, seed=1)
    )


def test_large_document_does_not_push_other_source_over_target(spark):
    rows = [
        (0, "word " * 1000, "a"),
        *((doc_id, "word", "b") for doc_id in range(1, 1001)),
    ]
    weights_df = spark.createDataFrame(
        [("a", 1), ("b", 1)], "source string, weight int"
    )
    mix = mix_sources(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), weights_df, budget_share=0.5
    )
    assert mix.documents().filter("source = 'b'").count() == 500


def test_mixes_edge_case_documents(odd_docs):
    mix = queries.build_standard_mix(odd_docs)
    report = mix.report().collect()
    mixed_rows = mix.documents().orderBy("mix_offset").collect()
    assert_reports_every_row(report, edge_case_documents())
    *offsets, total_tokens = accumulate(
        (count_tokens(row.text) for row in mixed_rows), initial=0
    )
    assert [row.mix_offset for row in mixed_rows] == offsets
    assert total_tokens == sum(row.taken for row in report)
    assert mix.documents(with_order=False).columns == odd_docs.columns


def test_empty_input_returns_no_rows(no_docs):
    assert queries.build_standard_mix(no_docs).report().count() == 0
