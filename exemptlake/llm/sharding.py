"""Stratified sharding that preserves the corpus's source distribution by proportional interleaving.

Each source's rows are shuffled by a seeded hash and ranked. Rank r of n maps to the fraction
(r + 0.5) / n, and sorting all rows by that fraction spaces every source evenly. Any contiguous
range, such as a shard or a training batch, then has approximately the same source distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, struct, xxhash64

from exemptlake.llm.rows import wrap_with_row_key, with_row_number, unwrap_rows
from exemptlake.operators.joins import join_aggregated
from exemptlake.session import materialize


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both contiguous from 0.

    Shard sizes differ by at most one row. Only ids and sources are sorted; the other columns are
    joined back once. The result depends on the seed, but not on input order or partitioning.

    Every row is assigned, including duplicates and rows with nulls. A null source is treated as a
    separate source. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an
    empty result.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    keyed_rows = wrap_with_row_key(docs, id_column)
    hashed_rows = keyed_rows.select(
        "key",
        struct(col("row")[source_column].alias("name")).alias("source"),
        xxhash64(lit(seed), col("row")[id_column]).alias("draw"),
    )
    source_counts = hashed_rows.groupBy("source").agg(count("*").alias("source_rows"))
    relative_ranks = materialize(
        join_aggregated(
            with_row_number(hashed_rows, ["source"], ["draw", "key"], "rank"),
            source_counts,
            ["source"],
        ).selectExpr("key", "draw", "(rank + 0.5D) / source_rows AS fraction")
    )
    num_rows = max(relative_ranks.count(), 1)
    assignments = (
        with_row_number(relative_ranks, [], ["fraction", "draw", "key"], "place")
        .withColumn("shard", expr(f"int(place * {shards} DIV {num_rows})"))
        .withColumn(
            "slot", expr(f"place - (shard * {num_rows}L + {shards - 1}) DIV {shards}")
        )
        .select("key", "shard", "slot")
    )
    return unwrap_rows(keyed_rows.join(assignments, "key"), "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one ``shard=N`` Parquet partition directory per shard, with rows sorted by slot.

    Multiple tasks can write to a shard, so shards can be any size. ``path`` must not already exist.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
