"""Spark session configuration and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from exemptlake.sources.folders import HadoopPath

CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONFIG_KEY = "spark.sql.shuffle.partitions"

# Overrides of Spark's defaults that can be applied to a running session.
_RUNTIME_SETTINGS = {
    # Use the last value of a duplicate JSON key instead of losing the whole object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions above twice the median size, even if it adds a shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Apply top-k limits before the shuffle, for k up to the search result limit.
    "spark.sql.optimizer.windowGroupLimitThreshold": "2000",
    # The JIT method size limit, which whole-stage codegen would exceed on the wide JSON mappings.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Both the JVM and Python buffer a few batches per task, and larger batches are no faster.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Spark retains its last 1,000 plan descriptions and regenerates a plan's for every stage.
    "spark.sql.ui.explainMode": "simple",
    # Streams must not drop late rows, so state grows with the keys. Keep it on disk, not the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark remove this session's checkpoints when they are no longer used.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every batch of a job reuses the same plans, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning most jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a configured Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("exemptlake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to an existing session without overriding explicit settings."""
    for name, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_CONFIG_KEY))


@contextmanager
def meanwhile(action: Callable[..., object], *arguments: object) -> Iterator[None]:
    """Run an independent Spark action concurrently with the ``with`` block to use idle cores."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(action, *arguments)
        yield
        future.result()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    Falls back to a temporary directory in local mode only.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="exemptlake-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *metrics: str
) -> tuple[DataFrame, list[int]]:
    """Materialize ``rows`` and collect ``metrics`` (SQL counts or sums) in the same pass."""
    observation = Observation()
    rows = materialize(
        rows.observe(observation, *(expr(metric).alias(metric) for metric in metrics))
    )
    return rows, [observation.get[metric] or 0 for metric in metrics]


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet so Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. In iterative self-joins those estimates
    multiply until the big-integer arithmetic stalls the planner.
    """
    return _round_trip_parquet(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on exit.

    Any result needed afterwards must be materialized inside the block.
    """
    scratch_dir = new_scratch_path(spark, "tables")
    try:
        yield lambda rows: _round_trip_parquet(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        HadoopPath(spark, scratch_dir).remove()


def _round_trip_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
