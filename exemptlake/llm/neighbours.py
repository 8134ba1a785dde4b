"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so clusters and duplicate vectors cannot cause
skew. Each tree is built once and then searched by every query block. A task holds one shard and
one block in memory at a time.

Irregular rows are handled as described in ``prepare_vectors``, and invalid vectors are excluded.
A query is only compared with vectors of the same dimension. Empty input returns an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size, xxhash64

from exemptlake.llm.arrays import to_lists, to_matrix
from exemptlake.llm.vantage_tree import VantagePointTree
from exemptlake.llm.vectors import prepare_vectors
from exemptlake.operators.ordering import top_k_per_group
from exemptlake.session import materialize

DEFAULT_RELAXATION = 2.0

_INDEX_SCHEMA = (
    "dimensions int, shard int, ids array<bigint>, vectors array<double>, "
    "vantage_rows array<bigint>, shells array<double>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
)


def _partition_vectors(
    df: DataFrame,
    id_column: str,
    vector_column: str,
    partition_column: str,
    partition_size: int,
) -> tuple[DataFrame, int]:
    """Assign valid vectors to hash partitions of up to roughly ``partition_size`` rows.

    Returns the vectors and the number of partitions.
    """
    vectors = prepare_vectors(df, id_column, vector_column).select("id", "vector")
    vectors = materialize(vectors.dropna())
    num_partitions = max(math.ceil(vectors.count() / partition_size), 1)
    partition_keys = {
        "dimensions": size("vector"),
        partition_column: pmod(xxhash64("id"), num_partitions).cast("int"),
    }
    return vectors.withColumns(partition_keys), num_partitions


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def build_index(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    shard_rows: int = 8192,
    leaf_rows: int = 128,
) -> DataFrame:
    """Index all valid vectors. The result has one row per tree and can be stored as Parquet."""
    if leaf_rows < 2:
        raise ValueError("A leaf must have room for two vectors")

    def build_tree(shard: pa.Table) -> pa.Table:
        vectors = to_matrix(shard["vector"]).astype(np.float64)
        tree = VantagePointTree.build(shard["id"].to_numpy(), vectors, leaf_rows)
        tree_columns = {
            name: to_lists(array.reshape(1, -1)) for name, array in vars(tree).items()
        }
        return pa.table(
            {name: shard[name][:1] for name in ("dimensions", "shard")} | tree_columns
        )

    vectors, _ = _partition_vectors(df, id_column, vector_column, "shard", shard_rows)
    shards = vectors.groupBy("dimensions", "shard")
    return materialize(shards.applyInArrow(build_tree, _INDEX_SCHEMA))


def _read_tree(row: pa.Table) -> VantagePointTree:
    ids, vectors, vantage_rows, shells = (
        row[name][0].values.to_numpy()
        for name in ("ids", "vectors", "vantage_rows", "shells")
    )
    return VantagePointTree(
        ids, vectors.reshape(len(ids), -1), vantage_rows, shells.reshape(-1, 2)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    relaxation: float = DEFAULT_RELAXATION,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """Find the top ``k`` neighbours of each query, excluding the vector with the query's own id.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's id and the inner product as ``score``.
    Ties are broken by ascending id. A subtree is pruned if its distance lower bound, multiplied by
    ``relaxation``, cannot improve on the current k-th best result. A factor of 1 gives an exact
    search; larger factors trade recall for speed.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("k and the relaxation must be 1 or more")

    def search_tree(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        vectors = to_matrix(block["vector"]).astype(np.float64)
        neighbours = _read_tree(shard).search(
            block["id"].to_numpy(), vectors, k, relaxation
        )
        return pa.table(list(neighbours), _RESULT_SCHEMA)

    query_vectors, num_blocks = _partition_vectors(
        queries, id_column, vector_column, "block", block_rows
    )
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    group_keys = ("dimensions", "shard", "block")
    candidates = (
        index.withColumn("block", _explode_range(num_blocks))
        .groupBy(*group_keys)
        .cogroup(
            query_vectors.withColumn("shard", _explode_range(num_shards)).groupBy(
                *group_keys
            )
        )
        .applyInArrow(search_tree, "query_id bigint, id bigint, score double")
    )
    top_k = top_k_per_group(candidates, ["query_id"], ["-score", "id"], k, "rank")
    return top_k.select("query_id", "rank", col("id").alias(id_column), "score")
