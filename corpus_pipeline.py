"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the table directory
(see ``exemptlake.llm.queries``). Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exemptlake.llm import queries
from exemptlake.llm.jaccard_join import drop_near_duplicates
from exemptlake.session import scratch_tables, materialize_to_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return docs.filter(
        queries.quality_model(docs, sf_dir).score() >= queries.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    return docs.filter(
        queries.toxicity_model(docs, sf_dir).score() < queries.TOXICITY_THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice yields two rows."""
    return queries.build_standard_mix(docs).documents(with_order=False)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row a position in a training sequence."""
    return queries.build_packing_manifest(docs)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging each as Parquet in shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as write_scratch_table:
        for stage in intermediate_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))
