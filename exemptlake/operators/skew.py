"""Detect hot keys that have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

from exemptlake.session import get_shuffle_partitions

# Expected number of sampled rows for a key right at the skew threshold.
_SAMPLES_PER_HOT_KEY = 50


def build_hot_key_predicate(
    df: DataFrame, key_cols: Sequence[str], min_rows: int
) -> Column | None:
    """Return a predicate matching keys with about ``min_rows`` rows or more, or None if none exist.

    Matches only the largest keys, up to the number of shuffle partitions; any other key is smaller
    than an average partition. Keys are detected from a sample, so use the predicate only to
    distribute work, never to determine results.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    hot_keys_df = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*key_cols).alias("key_hash"))
        .count()
        .filter(col("count") >= min_rows * fraction)
        .orderBy(desc("count"))
        .limit(get_shuffle_partitions(df.sparkSession))
    )
    hashes = [row.key_hash for row in hot_keys_df.collect()]
    return xxhash64(*key_cols).isin(hashes) if hashes else None
