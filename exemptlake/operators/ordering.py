"""Row numbers, running totals and lagged values for skewed groups.

A Spark window sorts each group in a single task. One federation reports a large share of all
personnel, so its rosters would cause straggler tasks. These operators return the same results as
window functions while distributing such groups across many tasks.

A sort order is a list of column names, with a leading ``-`` for descending. Nulls always sort last.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc_nulls_last,
    expr,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from exemptlake.functions.columns import ColumnOrName, coalesce_zero
from exemptlake.operators.skew import build_hot_key_predicate
from exemptlake.session import materialize, get_shuffle_partitions

# Groups with about this many rows or more are treated as skewed and split across tasks.
SKEW_THRESHOLD_CONFIG_KEY = "spark.exemptlake.heavyGroupRows"
DEFAULT_SKEW_THRESHOLD_ROWS = 100_000
# Groups are only co-located up to this fraction of the skew threshold, to keep tasks balanced.
_BUCKET_SIZE_FRACTION = 0.1
# Above this k, even the per-task top-k results are too large for a single task to merge.
_MAX_UNSALTED_TOP_K = 100
_TOP_K_SALTS = 128

_SLICE_COLUMN = "_slice"
_UNSLICED_ID = -1
_BUCKET_COLUMN = "_bundle"


def sort_columns(order_by: Sequence[str]) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [
        desc_nulls_last(name[1:]) if name.startswith("-") else asc_nulls_last(name)
        for name in order_by
    ]


def _get_skew_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            SKEW_THRESHOLD_CONFIG_KEY, str(DEFAULT_SKEW_THRESHOLD_ROWS)
        )
    )


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Repartition by bucket, so windows and joins whose keys include it need no further shuffle.

    After a plain ``repartition``, Spark would shuffle again for a join with additional keys.
    """
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _BUCKET_COLUMN)


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations over groups sorted without ties. Read the result from ``rows``.

    Skewed groups are range-partitioned into slices of consecutive rows. Each operation runs a
    window within the slice, then combines it with a carry value from the preceding slices. If no
    group is skewed, a plain window is used.
    """

    _rows: DataFrame
    _by: Sequence[str]
    _order: Sequence[str]
    _sliced: bool
    # The rows with their bucket ids, before repartitioning; None if not bucketed.
    _undealt: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Group and order ``df``. It is read more than once, so materialize it first if expensive."""
        is_hot_key = build_hot_key_predicate(df, group_by, _get_skew_threshold(df))
        if is_hot_key is None:
            return cls(df, group_by, order_by, False)
        # Range bounds come from a random sample, so materialize the slices before reusing them.
        skewed_df = materialize(
            df.filter(is_hot_key)
            .repartitionByRange(*group_by, *sort_columns(order_by))
            .withColumn(_SLICE_COLUMN, spark_partition_id())
        )
        unskewed_df = df.filter(~is_hot_key).withColumn(
            _SLICE_COLUMN, lit(_UNSLICED_ID)
        )
        return cls(unskewed_df.unionByName(skewed_df), group_by, order_by, True)

    @property
    def rows(self) -> DataFrame:
        """The input DataFrame with the columns added so far."""
        return self._rows.drop(_SLICE_COLUMN, _BUCKET_COLUMN)

    def bundled(self, bucket_key: Sequence[str]) -> OrderedGroups:
        """Co-locate groups that share ``bucket_key``, a subset of the grouping columns.

        Must be called before any other operation, and is required by ``join``. The groups and
        slices of a hot key remain distributed across all partitions.
        """
        df, bucket_id = self._rows, F.hash(*bucket_key)
        is_hot_key = build_hot_key_predicate(
            df, bucket_key, math.ceil(_BUCKET_SIZE_FRACTION * _get_skew_threshold(df))
        )
        if is_hot_key is not None:
            partition_id = pmod(
                F.hash(*self._partition()), get_shuffle_partitions(df.sparkSession)
            )
            bucket_id = when(is_hot_key, partition_id).otherwise(bucket_id)
        df = df.withColumn(_BUCKET_COLUMN, bucket_id)
        return replace(self, _rows=_repartition_by_bucket(df), _undealt=df)

    def join(self, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner-join the bucketed ``rows`` to ``lookup_df`` without reshuffling them.

        Each lookup row is replicated to the buckets that reference it, which is efficient when a
        bucket has few distinct join keys. A task holds only the lookup rows it needs. If column
        names collide, the column from ``lookup_df`` is kept.
        """
        join_keys = [_BUCKET_COLUMN, *on]
        replicated_df = _repartition_by_bucket(
            self._undealt.select(*join_keys).distinct().join(lookup_df, list(on))
        )
        df = self._rows.drop(_SLICE_COLUMN, *lookup_df.drop(*on).columns)
        # A sort-merge join would sort the rows again while the task still holds the first sort.
        return df.join(replicated_df.hint("shuffle_hash"), join_keys).drop(
            _BUCKET_COLUMN
        )

    def with_column(self, output_col: str, value: Column) -> OrderedGroups:
        """Add a column computed from a row-level expression."""
        return replace(self, _rows=self._rows.withColumn(output_col, value))

    def row_number(self, output_col: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        row_num = F.row_number().over(self._window()).cast("bigint")
        return self._accumulate(output_col, row_num, count("*"))

    def running_total(self, value: ColumnOrName, output_col: str) -> OrderedGroups:
        """Add the inclusive cumulative sum of ``value``, which must be numeric and non-null."""
        cumulative_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return self._accumulate(
            output_col, F.sum(value).over(cumulative_window), F.sum(value)
        )

    def previous(self, value: ColumnOrName, output_col: str) -> OrderedGroups:
        """Add the previous row's ``value`` without skipping nulls. A group's first row gets null."""
        window = self._window()
        lagged = lag(value).over(window)
        if not self._sliced:
            return replace(self, _rows=self._rows.withColumn(output_col, lagged))
        df = self._rows.withColumns(
            {output_col: lagged, "_place": F.row_number().over(window)}
        )
        df = self._with_carry(
            df,
            max_by(value, "_place"),
            lambda last, slice_window: lag(last).over(slice_window),
        )
        previous_value = when(col("_place") == 1, col("_carry")).otherwise(
            col(output_col)
        )
        return replace(
            self,
            _rows=df.withColumn(output_col, previous_value).drop("_place", "_carry"),
        )

    def _partition(self) -> Sequence[str]:
        return [*self._by, _SLICE_COLUMN] if self._sliced else self._by

    def _window(self) -> WindowSpec:
        partition_cols = (
            self._partition()
            if self._undealt is None
            else [_BUCKET_COLUMN, *self._partition()]
        )
        return Window.partitionBy(*partition_cols).orderBy(*sort_columns(self._order))

    def _accumulate(
        self, output_col: str, window_expr: Column, slice_total: Column
    ) -> OrderedGroups:
        if not self._sliced:
            return replace(self, _rows=self._rows.withColumn(output_col, window_expr))
        df = self._with_carry(
            self._rows,
            slice_total,
            lambda total, slice_window: F.sum(total).over(slice_window) - total,
        )
        df = df.withColumn(output_col, window_expr + coalesce_zero("_carry"))
        return replace(self, _rows=df.drop("_carry"))

    def _with_carry(
        self,
        df: DataFrame,
        slice_agg: Column,
        carry_fn: Callable[[Column, WindowSpec], Column],
    ) -> DataFrame:
        """Add ``_carry``, computed from the aggregates of the group's preceding slices.

        There are at most two slices per shuffle partition, so the values are safe to broadcast.
        """
        slice_key = struct(*self._by, _SLICE_COLUMN)
        slice_window = Window.partitionBy(*self._by).orderBy(_SLICE_COLUMN)
        carry_df = (
            df.filter(col(_SLICE_COLUMN) != _UNSLICED_ID)
            .groupBy(*self._by, _SLICE_COLUMN)
            .agg(slice_agg.alias("_summary"))
            .select(
                slice_key.alias("_key"),
                carry_fn(col("_summary"), slice_window).alias("_carry"),
            )
        )
        return df.join(broadcast(carry_df), slice_key == col("_key"), "left").drop(
            "_key"
        )


def add_global_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort globally and add a 1-based row number, in parallel. The result stays sorted."""
    sorted_df = materialize(
        df.orderBy(*sort_columns(order_by)).withColumns(
            {
                _SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # Ids are consecutive within a partition, so one offset per partition makes them contiguous.
    partition_stats = (
        sorted_df.groupBy(_SLICE_COLUMN).agg(F.min(output_col), count("*")).collect()
    )
    offsets, cumulative_count = {0: 0}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = cumulative_count + 1 - first_id
        cumulative_count += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L" for partition_id in range(max(offsets) + 1)
    )
    return sorted_df.withColumn(
        output_col, expr(f"{output_col} + array({offsets_sql})[{_SLICE_COLUMN}]")
    ).drop(_SLICE_COLUMN)


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    k: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1.

    Spark limits every group to ``k`` rows per task before the shuffle. For a large ``k``, these
    partial results are merged in two stages, the first of them salted.
    """

    def take_top_k(candidates: DataFrame, *salt_cols: str) -> DataFrame:
        window = Window.partitionBy(*group_by, *salt_cols).orderBy(
            *sort_columns(order_by)
        )
        return candidates.withColumn(rank_col, F.row_number().over(window)).filter(
            col(rank_col) <= k
        )

    if k > _MAX_UNSALTED_TOP_K:
        salt = spark_partition_id() % _TOP_K_SALTS
        df = take_top_k(df.withColumn("_salt", salt), "_salt").drop("_salt")
    return take_top_k(df)


def first_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1, "_first").drop("_first")
