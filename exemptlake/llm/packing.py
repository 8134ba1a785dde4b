"""Bin-pack document pieces into as few training sequences as possible, without splitting them.

Only the length histogram is collected to the driver. The packing plan built from it allocates
slots of each length to sequences. Each piece is then assigned a slot by its rank among pieces of
the same length.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from exemptlake.llm.packing_plan import Configuration, plan_sequences
from exemptlake.llm.rows import with_row_number, unwrap_rows
from exemptlake.session import materialize_to_parquet

# The knapsack solver's time and memory are quadratic in the capacity.
MAX_CAPACITY = 16_384
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_or_zero = when(col("length").between(1, capacity), col("length")).otherwise(
        0
    )
    demand = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_or_zero).count().collect():
        demand[length] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    return demand


def _build_placement_table(
    spark: SparkSession, plan: Counter[Configuration]
) -> DataFrame:
    """Map rank ranges to sequences and offsets, with one row per configuration and length."""
    placements = []
    next_rank = Counter()
    next_sequence = 0
    for configuration, num_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, count in configuration:
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * count
            placements.append(
                (length, first_rank, next_rank[length], count, next_sequence, offset)
            )
            offset += length * count
        next_sequence += num_sequences
    columns = np.array(placements, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return spark.createDataFrame(pa.table(list(columns), _PLACEMENT_COLUMNS))


def pack_pieces(pieces: DataFrame, capacity: int, *, seed: int = 0) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, both contiguous from 0.

    Every row, including duplicates, is a piece and must have a ``length`` from 1 to ``capacity``.
    Pieces of equal length are shuffled using the seed, independent of input order and partitioning.
    Sequence ids are ordered by longest piece, so shuffle the sequences before training. Existing
    columns with the output names are replaced. Empty input returns an empty result.
    """
    if not 1 <= capacity <= MAX_CAPACITY:
        raise ValueError(f"The capacity must be between 1 and {MAX_CAPACITY}")
    staged_pieces = materialize_to_parquet(
        pieces.select("length", struct("*").alias("row")).withColumns(
            {
                "draw": xxhash64(lit(seed), "row"),
                "serial": monotonically_increasing_id(),
            }
        )
    )
    plan = plan_sequences(_length_histogram(staged_pieces, capacity))
    # Safe to broadcast: its size depends only on the capacity and the fixed pricing round count.
    placements = broadcast(_build_placement_table(pieces.sparkSession, plan))
    assignments = (
        with_row_number(
            staged_pieces.drop("row"), ["length"], ["draw", "serial"], "rank"
        )
        .join(placements, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "serial",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )
    return unwrap_rows(
        staged_pieces.join(assignments, "serial"), "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate each sequence's token ``ids`` and collect the start ``offsets`` of its pieces."""
    pieces = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(
        pieces["ids"], lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), pieces["offset"].alias("offsets")
    )
