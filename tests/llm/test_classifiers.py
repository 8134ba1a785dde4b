"""Test the quality and toxicity classifiers on holdout and edge-case data. Insults are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from exemptlake.llm import queries, toxicity
from exemptlake.llm.labelled import sample_labelled_texts
from exemptlake.llm.quality import FourierFeatures, fit_quality_model
from exemptlake.llm.text_statistics import STATISTICS, text_statistics
from exemptlake.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import DOCUMENT_SCHEMA, edge_case_documents, random_prose
from tests.support import read_input_rows, sample_dir

LABEL_SCHEMA = "doc_id bigint, mark int"
EXAMPLE_SCHEMA = "id bigint, text string, label double"


@pytest.mark.parametrize(
    ("query", "label", "fold", "threshold", "rare_class", "least_f1"),
    [
        (queries.quality_scores, "quality", (4, 2), 0.7, 0, 0.97),
        (queries.toxicity_scores, "toxic", (5, 0), 0.5, 1, 0.8),
    ],
)
def test_holdout_f1_meets_minimum(
    spark, query, label, fold, threshold, rare_class, least_f1
):
    input_dir = sample_dir("sf0.1")
    rows = query(spark, input_dir).collect()
    assert len(rows) == len(read_input_rows(input_dir, "documents"))
    for row in rows:
        assert row.held_out == (
            zlib.crc32(str(row.doc_id).encode()) % fold[0] == fold[1]
        )
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    ground_truth = {
        row["doc_id"]: row[label] for row in read_input_rows(input_dir, "labels")
    }
    holdout_rows = [row for row in rows if row.held_out and row.doc_id in ground_truth]
    true_ids = {
        row.doc_id for row in holdout_rows if ground_truth[row.doc_id] == rare_class
    }
    predicted_ids = {row.doc_id for row in holdout_rows if row.predicted == rare_class}
    assert (
        2 * len(true_ids & predicted_ids) / (len(true_ids) + len(predicted_ids))
        >= least_f1
    )


@pytest.mark.parametrize(
    ("query", "held_out"),
    [
        (queries.quality_scores, queries.QUALITY_HOLDOUT_FILTER),
        (queries.toxicity_scores, queries.TOXICITY_HOLDOUT_FILTER),
    ],
)
def test_holdout_labels_and_sources_do_not_leak_into_scores(
    spark, sample, tmp_path, query, held_out
):
    flipped_labels = (
        f"IF({held_out}, 1 - {name}, {name}) AS {name}" for name in ("quality", "toxic")
    )
    for table, columns in (("labels", flipped_labels), ("documents", ["text"])):
        modified_df = queries.read_table(spark, sample, table).selectExpr(
            "doc_id", *columns
        )
        modified_df.write.parquet(str(tmp_path / f"{table}.parquet"))
    before, after = (
        dict(query(spark, input_dir).select("doc_id", "score").collect())
        for input_dir in (sample, str(tmp_path))
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(7, 1), (10, 1)],
        [(1, 0), (3, 0), (5, 0), (7, 1), (7, 1), (8, None), (None, 1), (10, 1)],
    ],
)
def test_scores_edge_case_documents(spark, odd_docs, no_docs, fit, labels):
    labels_df = spark.createDataFrame(labels, LABEL_SCHEMA)
    model = fit(sample_labelled_texts(odd_docs, labels_df, "mark", max_examples=100))
    scored = odd_docs.select("text", model.score()).collect()
    assert len(scored) == len(edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scored
    )
    assert (
        len(set(scored)) == len(dict(scored)) and dict(scored)[None] == dict(scored)[""]
    )
    assert no_docs.select(model.score()).collect() == []


def test_sampling_uses_majority_label_and_respects_max_examples(spark):
    docs_df = spark.createDataFrame(
        [(doc_id, "text", "a") for doc_id in range(5)], DOCUMENT_SCHEMA
    )
    labels_df = spark.createDataFrame(
        [(0, 1), (0, 1), (0, 0), (1, 0), (1, 1), (2, 0), (3, 7)], LABEL_SCHEMA
    )
    examples_df = sample_labelled_texts(
        docs_df, labels_df, "mark", max_examples=9
    ).select("id", "label")
    assert dict(examples_df.collect()) == {0: 1, 2: 0}
    assert (
        sample_labelled_texts(docs_df, labels_df, "mark", max_examples=1).count() == 1
    )


def test_computes_statistics_for_short_text():
    row = text_statistics(pa.array(["other", "Go on on.\nGo on on.\n#1 place"]))[1]
    ratios = dict(zip(STATISTICS, row**2, strict=True))
    expected = {"upper_case": 2 / 29, "symbols": 1 / 29, "short_words": 7 / 8}
    expected |= {
        "repeated_words": 3 / 8,
        "repeated_trigrams": 1 / 6,
        "repeated_lines": 1 / 3,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    fourier_params = rng.normal(size=(2, 20_000)), rng.uniform(0, 2 * math.pi, 20_000)
    left, right = FourierFeatures(np.zeros(2), np.ones(2), *fourier_params)(
        np.array([[0, 1], [1, 1]])
    )
    assert left @ right - 1 == pytest.approx(math.exp(-1 / 2), abs=0.02)


def test_quality_model_is_calibrated_on_noisy_nonlinear_data(spark):
    rng = np.random.default_rng(0)
    probability_by_length = {9: 0.1, 90: 0.8, 900: 0.1}
    rows = [
        (
            doc_id,
            random_prose(doc_id, num_words),
            float(rng.random() < probability_by_length[num_words]),
        )
        for doc_id, num_words in enumerate([*probability_by_length] * 400)
    ]
    model = fit_quality_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    for num_words, probability in probability_by_length.items():
        unseen_texts = pa.array(
            [random_prose(seed, num_words) for seed in range(5000, 5100)]
        )
        assert model.score_texts(unseen_texts).mean() == pytest.approx(
            probability, abs=0.07
        )


def test_toxicity_model_detects_unseen_inflection_at_end_of_long_text(spark):
    insults = ["grobnax", "grobnaxes", "Grobnaxed", "", "", "", "", ""]
    rows = [
        (n, f"{random_prose(n, 60)} {word}", float(bool(word)))
        for n, word in enumerate(insults * 40)
    ]
    model = fit_toxicity_model(spark.createDataFrame(rows, EXAMPLE_SCHEMA))
    long_text = random_prose(999, 50_000)
    clean_score, toxic_score = model.score_texts(
        pa.array([long_text, f"{long_text} GROBNAXING"])
    )
    assert clean_score < 0.2 and toxic_score > 0.8


def test_preserves_ngrams_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(toxicity, "_WINDOW", 7)
    texts = ["", "a", "Ab\tçd 漢字 abab abab", random_prose(0, 12)]
    padded = [f" {text.lower().expandtabs(1)} " for text in texts]
    expected_ngrams = [
        {text[n : n + k] for k in (3, 5) for n in range(len(text) - k + 1)}
        for text in padded
    ]
    actual = toxicity._hashed_ngrams(pa.array(texts), (3, 5), None)
    assert actual.sizes.tolist() == list(map(len, expected_ngrams))
