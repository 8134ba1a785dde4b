"""Test the license scan against a SQL reference and on deliberately corrupted notices."""

from unittest.mock import Mock

import duckdb
import pytest

from exemptlake.llm import licenses, queries
from exemptlake.llm.license_templates import LICENSE_NOTICES, LicenseTemplate
from exemptlake.llm.licenses import scan_licenses, tokenize_text
from tests.llm.corpus import DOCUMENT_SCHEMA, random_prose
from tests.support import assert_same_rows, get_physical_plan, rows_of, drop_columns

EDGE_CASE_TEXTS = [
    "CC BY cc-by cc_by, CC\nBY",
    "cc cc by by acc by cc byé",
    "All rights reserved",
    "all rights",
    "ALL RİGHTS RESERVED all rights reserved",
    "general public general public license all rights all rights reserved.",
    f"{random_prose(0, 3000)} GENERAL\x00PUBLIC[LICENSE",
]


def assert_matches_sql(spark, input_dir):
    documents = (
        queries.read_table(spark, input_dir, "documents")
        .select("doc_id", "text")
        .toArrow()
    )
    expected = (
        duckdb.connect()
        .register("documents", documents)
        .sql(queries.BASE_PHRASE_POSITIONS_SQL)
    )
    rows = rows_of(queries.license_report(spark, input_dir))
    assert_same_rows(
        drop_columns(rows, "labels", "score"), expected.to_arrow_table().to_pylist()
    )
    for row in rows:
        assert set(row["base_labels"].split(",")) <= {"", *row["labels"].split(",")}
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_sample_matches_sql(spark, sample):
    assert_matches_sql(spark, sample)


def test_edge_case_documents_match_sql(spark, odd_docs, tmp_path):
    edge_case_df = spark.createDataFrame(
        [(1, text, "a") for text in EDGE_CASE_TEXTS * 2], DOCUMENT_SCHEMA
    )
    odd_docs.unionByName(edge_case_df, True).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_matches_sql(spark, str(tmp_path))


def test_edited_notices_match_only_within_tolerance(spark):
    (notice,) = (
        tokenize_text(template.text)
        for template in LICENSE_NOTICES
        if template.label == "mit"
    )
    variants = [
        notice,
        [*notice[:8], "one", "two", *notice[8:20], *notice[21:]],
        [*notice[:10], "x", notice[11], "y", notice[13], "z", *notice[15:]],
        notice * 2,
        notice[:20],
        notice[15:] + notice[:15],
        [*notice[:15], *["filler"] * 6, *notice[15:]],
    ]
    rows = [
        (n, f"See: {' '.join(words).upper()}. End", "a")
        for n, words in enumerate(variants)
    ]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    matches_df = scan_licenses(docs_df).selectExpr("doc_id", "inline(matches)")
    num_words = len(notice)
    matches = sorted(matches_df.drop("template").collect())
    assert matches == [
        (0, 1, 1 + num_words, "mit", 1, " ".join(notice)),
        (1, 1, 2 + num_words, "mit", 1 - 3 / num_words, " ".join(variants[1])),
        (2, 1, 1 + num_words, "mit", 1 - 3 / num_words, " ".join(variants[2])),
        (3, 1, 1 + num_words, "mit", 1, " ".join(notice)),
        (3, 1 + num_words, 1 + 2 * num_words, "mit", 1, " ".join(notice)),
    ]


def test_matching_is_case_insensitive_for_ascii_only(spark):
    # Synthetic texts. Unicode lowercasing would convert the Kelvin sign to "k".
    texts = [
        "Libre ÉTÉ, OK",
        "LIBRE Été ok",
        "libre été ok",
        "libre Été o\u212a",
        "SOLO",
        "",
        None,
    ]
    docs_df = spark.createDataFrame(
        [(7, text, "a") for text in texts] * 2, DOCUMENT_SCHEMA
    )
    result_df = scan_licenses(
        docs_df,
        [LicenseTemplate("three", "Libre Été OK"), LicenseTemplate("one", "solo")],
    )
    expected = [
        (3, []),
        (3, ["libre Été ok"]),
        (3, []),
        (3, []),
        (1, ["solo"]),
        (0, []),
        (0, []),
    ]
    assert sorted(result_df.select("n_words", "matches.words").collect()) == sorted(
        expected * 2
    )


def test_splits_words_on_non_alphanumeric_ascii(spark):
    code_points = [*range(300), 0x2028, 0x1F33F]
    docs_df = spark.createDataFrame(
        [(code, f"a{chr(code)}b", "a") for code in code_points], DOCUMENT_SCHEMA
    )
    word_counts = dict(scan_licenses(docs_df).select("doc_id", "n_words").collect())
    assert word_counts == {
        code: 1 if code > 127 or chr(code).isalnum() else 2 for code in code_points
    }


def test_prefilters_words_before_ngram_hashing_and_case_folding(odd_docs, monkeypatch):
    mock_materialize = Mock(side_effect=lambda df: df)
    monkeypatch.setattr(licenses, "materialize", mock_materialize)
    scan_licenses(odd_docs)
    downstream_plan, filter_join, upstream_plan = get_physical_plan(
        *mock_materialize.call_args.args
    ).partition("Join [opening")
    per_word_plan = upstream_plan.partition("BroadcastExchange")[0]
    assert (
        filter_join
        and "AS gram" in downstream_plan
        and "regexp_extract_all" in per_word_plan
    )
    assert "translate" not in per_word_plan and "AS gram" not in per_word_plan


def test_rejects_template_that_could_match_without_shared_ngram(no_docs):
    with pytest.raises(ValueError, match="sure to survive"):
        scan_licenses(no_docs, [LicenseTemplate("loose", "free for any use", 0.5)])


def test_empty_input_returns_no_rows(no_docs):
    assert scan_licenses(no_docs).count() == 0
