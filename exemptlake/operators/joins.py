"""Joins for inputs with skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from exemptlake.operators.skew import build_hot_key_predicate

# With a few id or numeric columns, this many rows take up tens of megabytes.
MAX_BROADCAST_ROWS = 500_000
# Maximum number of keys to push down to the Parquet reader, which skips non-matching pages.
_MAX_PUSHED_KEYS = 100
# Number of salt values per hot key in a many-to-many join.
_JOIN_SALTS = 64


def broadcast_if_few(narrow_df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if the row count bound ``at_most`` allows it. Otherwise the join shuffles.

    Spark can detect at runtime that a computed side is small, but only after shuffling the other.
    """
    return broadcast(narrow_df) if at_most <= MAX_BROADCAST_ROWS else narrow_df


def join_aggregated(
    rows: DataFrame,
    aggregated_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: float = math.inf,
) -> DataFrame:
    """Join skewed ``rows`` to ``aggregated_df``, which was aggregated by the join key.

    Spark would run the final aggregation in the join stage, which prevents adaptive query execution
    (AQE) from splitting skewed partitions. Rebalancing ``aggregated_df`` first leaves a plain
    shuffle on both sides, so a hot key can be spread across tasks. It also exposes the actual size,
    so a small aggregate is broadcast. If the row count bound ``at_most`` is small enough, the
    aggregate is broadcast directly instead.
    """
    can_broadcast = at_most <= MAX_BROADCAST_ROWS
    return rows.join(
        aggregated_df.hint("broadcast" if can_broadcast else "rebalance"), list(on), how
    )


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], heavy_rows: int
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys.

    AQE detects skew from a task's input size, but here the work is quadratic in that size. For each
    key with about ``heavy_rows`` or more rows on the left, the left rows are salted across tasks
    and the right rows are replicated for every salt.
    """
    is_hot_key = build_hot_key_predicate(left, on, heavy_rows)
    if is_hot_key is None:
        return left.join(right.hint("merge"), list(on))
    num_salts = when(is_hot_key, _JOIN_SALTS).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(*left.columns), num_salts))
    replicated_right = right.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_left.join(replicated_right.hint("merge"), [*on, "_salt"]).drop(
        "_salt"
    )


def prefilter_by_batch_keys(
    table: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    only_if_cheap: bool = False,
) -> DataFrame:
    """Filter a large table to the rows whose key may appear in ``batch``.

    Matching is null-safe and never drops a matching row, but hash collisions may cause a few false
    positives. Rows with equal keys are kept or dropped together. A small batch's keys are pushed
    down to the scan and a medium batch is broadcast. A large batch uses a shuffle join, unless
    ``only_if_cheap`` is set, in which case the table is returned unfiltered. ``batch`` should be
    materialized.
    """
    batch_size = batch.count()
    if batch_size <= _MAX_PUSHED_KEYS:
        key_rows = batch.select(*key).collect()
        for key_col in key:
            values = {row[key_col] for row in key_rows}
            is_in_batch = col(key_col).isin(*values - {None})
            table = table.filter(
                is_in_batch | isnull(key_col) if None in values else is_in_batch
            )
    elif batch_size > MAX_BROADCAST_ROWS and only_if_cheap:
        return table
    batch_hashes = batch.select(xxhash64(*key).alias("_key_hash"))
    batch_hashes = (
        batch_hashes.distinct() if batch_size > MAX_BROADCAST_ROWS else batch_hashes
    )
    hashed_table = table.withColumn("_key_hash", xxhash64(*key))
    return join_aggregated(
        hashed_table, batch_hashes, ["_key_hash"], "left_semi", at_most=batch_size
    ).drop("_key_hash")
