"""Unique row keys, prefix sums and row numbers for DataFrames with arbitrary ids and columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.operators.ordering import sort_columns
from exemptlake.session import materialize, materialize_to_parquet


def wrap_with_row_key(rows: DataFrame, id_column: str, **derived: Column) -> DataFrame:
    """Wrap each row in a ``row`` struct to avoid column name collisions, and add a unique ``key``.

    Operators can then work on a few narrow or ``derived`` columns and join their results back.
    Keys sort in id order, nulls last. The key is normally the id itself. If any ids are duplicated
    or null, the rows are materialized once with serial numbers, which only break ties between
    identical rows.
    """
    columns = {"key": col(id_column), "row": struct("*"), **derived}
    wrapped = rows.select(*(column.alias(name) for name, column in columns.items()))
    if wrapped.groupBy("key").count().filter("key IS NULL OR count > 1").isEmpty():
        return wrapped
    composite_key = struct(
        isnull("key").alias("missing"),
        col("key").alias("id"),
        xxhash64(col("row").cast("string")).alias("content"),
        monotonically_increasing_id().alias("serial"),
    )
    return materialize_to_parquet(wrapped.withColumn("key", composite_key))


def extract_id_from_key(rows: DataFrame, key_column: str, id_column: str) -> Column:
    """Extract the original id from a key created by ``wrap_with_row_key``."""
    key_field, id_field = rows.select("key", col("row")[id_column]).schema
    return (
        col(key_column)
        if key_field.dataType == id_field.dataType
        else col(key_column)["id"]
    )


def unwrap_rows(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and add ``result_columns``, replacing fields of the same name."""
    row = col("row")
    for name in result_columns:
        row = row.withField(name, col(name))
    return rows.select(row.alias("row")).select("row.*")


def with_prefix_sums(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum per group for each of the non-null ``values``.

    Rows are range-partitioned evenly, so a large group is spread across tasks even if it spans the
    whole table. Only the first group in a partition can continue from an earlier one, so at most
    one offset per partition is broadcast. ``order`` should have no ties. Materialize ``rows`` if
    it is expensive to compute, because range partitioning samples it first.
    """
    partitioned = materialize(
        rows.repartitionByRange(*sort_columns([*by, *order])).withColumn(
            "_part", struct(*by, spark_partition_id().alias("_range"))
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = Window.partitionBy(*(f"_part.{name}" for name in by)).orderBy(
        "_part._range"
    )
    offset_columns = (
        F.sum(name).over(group_window.rowsBetween(*preceding_frame)).alias(name)
        for name in values
    )
    partition_offsets = (
        partitioned.groupBy("_part")
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .select("_part", *offset_columns)
        .dropna()
        .select("_part", struct(*values).alias("_carry"))
    )
    local_window = (
        Window.partitionBy("_part")
        .orderBy(*sort_columns(order))
        .rowsBetween(*preceding_frame)
    )
    prefix_sums = {
        name: coalesce_zero(F.sum(value).over(local_window))
        + coalesce_zero(f"_carry.{name}")
        for name, value in values.items()
    }
    joined = partitioned.join(broadcast(partition_offsets), "_part", "left")
    return joined.withColumns(prefix_sums).drop("_part", "_carry")


def with_row_number(
    rows: DataFrame, by: Sequence[str], order: Sequence[str], output_column: str
) -> DataFrame:
    """Add a 0-based row number within each group. See ``with_prefix_sums`` for caveats."""
    return with_prefix_sums(rows, by, order, **{output_column: lit(1)})
