"""Queries that apply each operator to a full table, with the signature ``(spark, data_dir)``.

``data_dir`` contains these Parquet tables:

- ``documents``: doc_id, text, source, and any other columns
- ``labels``: doc_id and the binary (0 or 1) labels quality and toxic, for a subset of documents
- ``embeddings``: vec_id, embedding, label
- ``conversations``: conv_id, turn, role, text
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lit, octet_length

from exemptlake.functions.columns import coalesce_empty
from exemptlake.llm.chat import format_chats
from exemptlake.llm.encoders import CachedWordEncoder
from exemptlake.llm.grid_join import near_duplicate_vectors
from exemptlake.llm.jaccard_join import near_duplicate_classes
from exemptlake.llm.labelled import sample_labelled_texts
from exemptlake.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from exemptlake.llm.licenses import scan_licenses
from exemptlake.llm.mixing import DatasetMix, cycle_weights, mix_sources
from exemptlake.llm.neighbours import build_index, search_index
from exemptlake.llm.packing import pack_pieces
from exemptlake.llm.quality import QualityModel, fit_quality_model
from exemptlake.llm.sharding import assign_shards
from exemptlake.llm.tokens import tokenize_into_pieces
from exemptlake.llm.toxicity import ToxicityModel, fit_toxicity_model
from exemptlake.session import configure

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
# Maximum number of training examples per classifier. Holdout documents are never used for training.
MAX_EXAMPLES = 200_000
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 <=> 2"
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 <=> 0"

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

# The license report counts every occurrence of these phrases.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("gpl", "general public license"),
    LicenseTemplate("reserved", "all rights reserved"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for the operators and read a Parquet table from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _load_training_examples(
    docs: DataFrame, data_dir: str, label_column: str, holdout_filter: str
) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        ~expr(holdout_filter)
    )
    return sample_labelled_texts(docs, labels, label_column, max_examples=MAX_EXAMPLES)


def quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality classifier on ``docs`` using the labels in ``data_dir``."""
    return fit_quality_model(
        _load_training_examples(docs, data_dir, "quality", QUALITY_HOLDOUT_FILTER)
    )


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on ``docs`` using the labels in ``data_dir``."""
    return fit_toxicity_model(
        _load_training_examples(docs, data_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    )


def build_standard_mix(docs: DataFrame) -> DatasetMix:
    """Mix sources with cyclic weights 3, 1, 2, a budget of 150% of all words and up to 2 epochs."""
    return mix_sources(
        docs, cycle_weights(docs, (3, 1, 2)), budget_share=1.5, max_epochs=2
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's placement and a checksum of its token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, CachedWordEncoder(path), SEQUENCE_TOKENS, end_id=0
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and links (Jaccard 0.8, five-word shingles)."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of every document piece in 2,048-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and source target under ``build_standard_mix``."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format chats as ChatML with training spans, dropping duplicates and prefixes of others."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 16 shards balanced by row count.

    ``grown_shard`` is null because adding a shard would repartition the entire sequence.
    """
    text = coalesce_empty("text")
    return assign_shards(read_table(spark, data_dir, "documents"), shards=16).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and component within its label (cosine 0.93)."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), 0.93, within=["label"]
    )


def _predict_holdout(
    docs: DataFrame, score: Column, holdout_filter: str, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id", expr(holdout_filter).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_model(docs, data_dir).score()
    return _predict_holdout(docs, score, QUALITY_HOLDOUT_FILTER, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(docs, data_dir).score()
    return _predict_holdout(docs, score, TOXICITY_HOLDOUT_FILTER, TOXICITY_THRESHOLD)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ``BASE_PHRASES`` positions, all matched labels and maximum similarity per document."""
    templates = BASE_PHRASES + LICENSE_NAMES + LICENSE_NOTICES
    return (
        scan_licenses(read_table(spark, data_dir, "documents"), templates)
        .withColumn(
            "base",
            F.filter("matches", lambda match: match.template < len(BASE_PHRASES)),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "bigint(size(base)) AS n_base",
            "array_min(base.first_word) AS first_word",
            "array_max(base.first_word) AS last_word",
            "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
            "array_join(array_sort(array_distinct(matches.label)), ',') AS labels",
            "coalesce(array_max(matches.similarity), 0D) AS score",
        )
    )


# DuckDB SQL for the ``license_report`` columns that depend only on the base phrases.
BASE_PHRASE_POSITIONS_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS document, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), places AS (
    SELECT document, place, CASE
        WHEN word = 'cc' AND lead(word) OVER onward = 'by' THEN 'cc-by'
        ELSE CASE concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward)
            WHEN 'general public license' THEN 'gpl'
            WHEN 'all rights reserved' THEN 'reserved'
        END
    END AS label
    FROM words
    WINDOW onward AS (PARTITION BY document ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (document)
GROUP BY document, doc_id, n_words
"""
