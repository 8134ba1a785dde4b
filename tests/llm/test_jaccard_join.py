"""Test the chosen-path Jaccard similarity join against a brute-force reference."""

import random
from collections import Counter

import pytest

from exemptlake.llm import queries
from exemptlake.llm.chosen_paths import ChosenPathConfig
from exemptlake.llm.jaccard_join import drop_near_duplicates, near_duplicate_classes
from exemptlake.llm.slicing import (
    pair_all_slices,
    pair_adjacent_slices,
    pair_unconnected_slices,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    brute_force_components,
    edge_case_documents,
    random_words,
)
from tests.support import collect_column, read_input_rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    def are_similar(a, b):
        return not a.isdisjoint(b) and len(a & b) / len(a | b) >= 0.8

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    components = brute_force_components([shingles(row[1]) for row in rows], are_similar)
    return Counter(
        (rows[index][0], rows[root][0], degree, root == index)
        for index, (root, degree) in enumerate(components)
    )


def count_result_rows(df):
    return Counter(map(tuple, df.collect()))


def test_skewed_buckets_with_near_duplicates_chains_and_shared_passages(spark):
    rng = random.Random(0)
    base = random_words(0, 150)
    passage = random_words(1, 60)
    texts = [
        *(
            [word if rng.random() > 0.01 else f"changed{n}" for word in base]
            for n in range(120)
        ),
        *(passage + random_words(n, 10 + n % 40) for n in range(100, 200)),
        *(random_words(2, 400)[start : start + 100] for start in range(0, 300, 8)),
        *[base] * 30,
        [word.upper() + "\n" for word in base],
    ]
    rows = [(doc_id, " ".join(words), "a") for doc_id, words in enumerate(texts)]
    config = ChosenPathConfig(recall=0.999999, small_bucket=8, max_depth=3)
    result_df = near_duplicate_classes(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), config, slice_rows=25
    )
    assert count_result_rows(result_df) == brute_force(rows)


def test_drops_outliers_connected_to_large_cluster_by_single_edge(spark):
    # Each outlier meets the similarity threshold with just one cluster member, whose suffix it shares.
    base = random_words(0, 150)
    texts = [base + random_words(seed, 12) for seed in range(1, 201)]
    texts += [
        texts[index] + random_words(1000 + index, 25) for index in range(0, 200, 10)
    ]
    texts += [base + random_words(2000, 60)]
    rows = [(doc_id, " ".join(words), "a") for doc_id, words in enumerate(texts)]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), slice_rows=6
    )
    expected = [doc_id for doc_id, _, _, is_kept in brute_force(rows) if is_kept]
    assert collect_column(deduplicated_df, "doc_id") == expected == [0, 220]


def test_slice_pair_count_is_linear_in_connected_component_size(spark):
    leaves_df = spark.range(10_000).selectExpr(
        "id node", "0 bucket", "10000 size", "0 bucket_bytes"
    )
    nodes_df = leaves_df.selectExpr(
        "node", "0 AS bytes", "IF(node < 5, NULL, 7) AS component"
    )
    sliced_df = pair_all_slices(leaves_df, slice_rows=50)
    pair_counts = [
        df.dropDuplicates(["slice"])
        .selectExpr("sum(last_met - first_met + 1)")
        .first()[0]
        for df in (
            sliced_df,
            pair_adjacent_slices(sliced_df),
            pair_unconnected_slices(sliced_df, nodes_df, 50),
        )
    ]
    assert pair_counts == [200 * 200, 3 * 200 - 2, 2 * 200 + 1]


@pytest.mark.parametrize("recall", [0.7, 0.999])
def test_meets_recall_at_threshold_without_false_positives(spark, recall):
    # A 104-word text has 100 shingles. Its 84-word prefix shares 80, and its 83-word prefix 79.
    prefix_lengths = {doc_id: 84 if doc_id < 300 else 83 for doc_id in range(400)}
    rows = [
        (doc_id, " ".join(random_words(doc_id, 104)), "a") for doc_id in prefix_lengths
    ]
    rows += [
        (1000 + n, " ".join(random_words(n, length)), "a")
        for n, length in prefix_lengths.items()
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    duplicates = (
        near_duplicate_classes(docs_df, ChosenPathConfig(recall=recall))
        .filter("NOT kept")
        .collect()
    )
    assert all(row.class_id == row.doc_id - 1000 < 300 for row in duplicates)
    assert len(duplicates) >= recall * 300


def test_higher_recall_requires_more_runs():
    runs = [ChosenPathConfig(recall=recall).runs for recall in (0.5, 0.9, 0.999)]
    assert runs == sorted(set(runs))


def test_sample_matches_brute_force(spark, sample):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample, "documents")
    ]
    assert count_result_rows(queries.duplicate_documents(spark, sample)) == brute_force(
        rows
    )


def test_deduplicates_edge_case_documents(odd_docs):
    expected = brute_force(edge_case_documents())
    assert count_result_rows(near_duplicate_classes(odd_docs)) == expected
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        row[0] for row in expected.elements() if row[3]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_classes(no_docs).count() == 0
