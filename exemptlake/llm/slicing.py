"""Split buckets into slices of bounded size and select the slice pairs to compare.

Each function returns one row per ``node`` and ``bucket``, with the node's ``slice`` and the range
of slices it is compared with, ``first_met`` to ``last_met``. A null slice is never compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from exemptlake.operators.joins import join_aggregated

# Approximate maximum text size per slice.
_SLICE_BYTES = 4_000_000
# Above this threshold, pruning slice pairs is cheaper than comparing all of them.
IS_HUGE_BUCKET = "slices > 16"


def _num_slices(num_rows: Column, total_bytes: Column, slice_rows: int) -> Column:
    slices_by_bytes = least(num_rows, total_bytes / _SLICE_BYTES)
    return ceil(greatest(num_rows / slice_rows, slices_by_bytes)).cast("int")


def _assign_slice(num_slices_column: str) -> Column:
    return pmod(xxhash64("node"), num_slices_column).cast("int")


def pair_all_slices(leaf_buckets_df: DataFrame, slice_rows: int) -> DataFrame:
    """Slice each bucket from ``assign_leaf_buckets`` and pair all slices, including self-pairs."""
    num_slices = _num_slices(col("size"), col("bucket_bytes"), slice_rows)
    return leaf_buckets_df.select(
        "node", "bucket", num_slices.alias("slices")
    ).withColumns(
        {
            "slice": _assign_slice("slices"),
            "first_met": lit(0),
            "last_met": col("slices") - 1,
        }
    )


def pair_adjacent_slices(sliced_df: DataFrame) -> DataFrame:
    """Limit huge buckets to same or adjacent slices, enough to connect a near-duplicate group."""
    return sliced_df.withColumns(
        {
            "first_met": expr(
                f"IF({IS_HUGE_BUCKET}, greatest(first_met, slice - 1), first_met)"
            ),
            "last_met": expr(
                f"IF({IS_HUGE_BUCKET}, least(last_met, slice + 1), last_met)"
            ),
        }
    )


def pair_unconnected_slices(
    sliced_df: DataFrame, nodes_df: DataFrame, slice_rows: int
) -> DataFrame:
    """Return the remaining slice pairs in huge buckets, given each node's current ``component``.

    Edges within a bucket's largest connected component are redundant. Nodes outside that component
    get their own slices, and only pairs involving one of those slices are kept.
    """
    members_df = sliced_df.filter(IS_HUGE_BUCKET).join(
        nodes_df.select("node", "bytes", "component"), "node"
    )
    largest_component_df = (
        members_df.groupBy("bucket", "component")
        .agg(count("component").alias("size"))
        .groupBy("bucket")
        .agg(expr("max(struct(size, component)).component AS largest"))
    )
    is_unconnected = expr("(component = largest) IS NOT TRUE")
    members_df = join_aggregated(members_df, largest_component_df, ["bucket"])
    slice_count_expr = _num_slices(count("*"), F.sum("bytes"), slice_rows).alias(
        "strange"
    )
    slice_counts_df = (
        members_df.filter(is_unconnected).groupBy("bucket").agg(slice_count_expr)
    )
    num_extra_slices = col("strange")
    num_slices = col("slices")
    resliced_df = join_aggregated(members_df, slice_counts_df, ["bucket"]).withColumns(
        {
            "slice": when(is_unconnected, _assign_slice("strange")).otherwise(
                num_extra_slices + col("slice")
            ),
            "last_met": num_extra_slices
            - 1
            + when(is_unconnected, num_slices).otherwise(0),
        }
    )
    completed_df = sliced_df.filter(f"NOT {IS_HUGE_BUCKET}").withColumn(
        "slice", lit(None)
    )
    return resliced_df.select(*sliced_df.columns).unionByName(completed_df)
