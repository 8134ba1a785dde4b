"""Helpers for reading warehouse tables as streams and writing streams to a warehouse.

Spark may replay a micro-batch after a restart, so every streaming job writes idempotently. None
uses a watermark, because data can arrive years late and must still be processed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from exemptlake.schema import Table
from exemptlake.session import SHUFFLE_PARTITIONS_CONFIG_KEY, get_shuffle_partitions
from exemptlake.sources.folders import create_file_stream_reader, row_source_version
from exemptlake.sources.warehouse import Warehouse

BYTES_PER_BATCH = 64 * 1024**3
_BATCHES_PER_COMPACTION = 20


def read_table_stream(
    warehouse: Warehouse, table: Table, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the existing rows of ``table`` and all rows later landed, appended or upserted.

    Files are read in place, at least one per micro-batch. A rewritten row is emitted again with a
    higher ``version``. Full table rewrites are ignored until the next start, and deletes are not
    propagated.
    """
    pattern, start_version = warehouse.feed(table)
    reader = create_file_stream_reader(warehouse.spark, bytes_per_batch).option(
        "recursiveFileLookup", True
    )
    stream_df = reader.schema(table.ddl).parquet(pattern)
    stream_df = stream_df.withColumns(
        {**table.derived(), "version": row_source_version(table.name)}
    )
    return stream_df.filter(col("version") >= start_version)


@contextmanager
def state_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    """Permanently set the state partition count of streams first started in this context."""
    original_count = get_shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_PARTITIONS_CONFIG_KEY, count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS_CONFIG_KEY, original_count)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    tables: Sequence[Table],
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch and periodically compacts ``tables``.

    The checkpoint is stored under ``name`` in the warehouse. ``interval`` is the processing-time
    trigger, such as "5 minutes". Without one, the query processes all available input and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch)
        if (batch_id + 1) % _BATCHES_PER_COMPACTION == 0:
            for table in tables:
                warehouse.compact(table)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", (warehouse.root / "_streams" / name).path
    ).start()
