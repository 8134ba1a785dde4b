"""Replay full tables through the streaming jobs in a scratch warehouse and return the output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from exemptlake.plans.tables import AS_OF, open_warehouse, create_scratch_warehouse
from exemptlake.schema import (
    FILING_FIELDS,
    FILINGS,
    ORG_DOCUMENTS,
    PERSONNEL,
    RETURN_ARCHIVES,
    RETURN_FILES,
    SEARCH_PAGES,
    Table,
)
from exemptlake.streaming import loads, monitors, snapshots
from exemptlake.streaming.arrivals import read_table_stream, state_partitions


def _replay_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_table_stream(open_warehouse(spark, data_dir), table)


def stream_personnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the return archives and return the newly inserted personnel rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    previous_max_id = warehouse.greatest_id(PERSONNEL)
    archives = _replay_table(spark, data_dir, RETURN_ARCHIVES)
    loads.stream_personnel(warehouse, archives, now=AS_OF).awaitTermination()
    inserted = warehouse.read(PERSONNEL).filter(col("id") > previous_max_id)
    return inserted.drop("ingested_at", "first_arrival")


def stream_filing_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert filings from streamed organization documents and return the resulting table."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    documents = _replay_table(spark, data_dir, ORG_DOCUMENTS)
    loads.stream_filing_upserts(warehouse, documents, now=AS_OF).awaitTermination()
    return warehouse.read(FILINGS).select("id", *FILING_FIELDS, *FILINGS.derived())


def stream_crawl_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search pages and return the crawl progress of each state listing."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    pages = _replay_table(spark, data_dir, SEARCH_PAGES)
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        query = monitors.stream_crawl_progress(warehouse, pages)
    query.awaitTermination()
    return warehouse.read(monitors.CRAWL_PROGRESS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the search pages and documents and return hourly request outcomes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    responses = (
        _replay_table(spark, data_dir, table) for table in (SEARCH_PAGES, ORG_DOCUMENTS)
    )
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        query = monitors.stream_fetch_health(warehouse, *responses)
    query.awaitTermination()
    return warehouse.read(monitors.FETCH_HEALTH)


def stream_match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream returns and filings and report each return's matched filing or pending status."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    returns, filings = (
        _replay_table(spark, data_dir, table) for table in (RETURN_FILES, FILINGS)
    )
    snapshots.stream_match_returns(warehouse, returns, filings).awaitTermination()
    return warehouse.read(snapshots.RETURN_MATCHES)


def stream_latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the filings and return each organization's latest plausible filing."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    filings = _replay_table(spark, data_dir, FILINGS)
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        query = snapshots.stream_latest_filings(warehouse, filings)
    query.awaitTermination()
    return warehouse.read(snapshots.LATEST_FILINGS)


def stream_pay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the personnel table and return the active alerts for large pay changes."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    personnel = _replay_table(spark, data_dir, PERSONNEL)
    snapshots.stream_pay_alerts(warehouse, personnel).awaitTermination()
    return snapshots.get_active_alerts(warehouse)
