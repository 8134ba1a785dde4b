"""Streaming jobs that monitor crawl progress and fetch health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, window
from pyspark.sql.streaming import StreamingQuery

from exemptlake.operators.joins import prefilter_by_batch_keys
from exemptlake.schema import ORG_DOCUMENTS, SEARCH_PAGES, Table
from exemptlake.session import materialize
from exemptlake.sources.search_pages import (
    HEALTH_CHARITIES,
    LISTING_KEY,
    SearchScope,
    latest_fetches,
    listing_progress,
)
from exemptlake.sources.warehouse import Warehouse
from exemptlake.streaming.arrivals import start_stream

_LISTING_COLUMNS = {"crawl_id": "bigint", "search_state": "string"}

CRAWLED_PAGES = Table(
    "crawled_pages",
    {**_LISTING_COLUMNS, "page": "int", "answered": "boolean", "records": "int"},
    key=(*LISTING_KEY, "page"),
)

CRAWL_PROGRESS = Table(
    "crawl_progress",
    {**_LISTING_COLUMNS, "pages": "int", "records": "bigint", "progress": "string"},
    key=LISTING_KEY,
)

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "source": "string",
        "hour_start": "timestamp",
        **dict.fromkeys(
            ("fetches", "ok", "not_found", "no_answer", "failed"), "bigint"
        ),
    },
    key=("source", "hour_start"),
)


def stream_crawl_progress(
    warehouse: Warehouse,
    pages: DataFrame,
    every: str | None = None,
    scope: SearchScope = HEALTH_CHARITIES,
) -> StreamingQuery:
    """Maintain ``crawl_progress``: which listings are ready to ingest and where the others resume.

    State is one small entry per page, not per listing, so a long listing is spread over all tasks.
    Each micro-batch recomputes progress for the affected listings.
    """

    def write_batch(batch: DataFrame) -> None:
        changes = materialize(batch)
        warehouse.upsert(CRAWLED_PAGES, changes)
        affected = prefilter_by_batch_keys(
            warehouse.read(CRAWLED_PAGES), changes, LISTING_KEY
        )
        warehouse.upsert(CRAWL_PROGRESS, listing_progress(affected))

    fetches = latest_fetches(pages, scope)
    tables = [CRAWLED_PAGES, CRAWL_PROGRESS]
    return start_stream(
        warehouse, "crawl_progress", fetches, write_batch, tables, every
    )


def stream_fetch_health(
    warehouse: Warehouse,
    pages: DataFrame,
    documents: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``fetch_health``: deduplicated request counts by outcome, source and UTC hour."""
    pages, documents = (
        df.select(
            lit(table.name).alias("source"), "fetch_id", "fetched_at", "http_status"
        )
        for df, table in ((pages, SEARCH_PAGES), (documents, ORG_DOCUMENTS))
    )
    status = col("http_status")
    counts = (
        pages.unionByName(documents)
        .dropDuplicates(["source", "fetch_id"])
        .groupBy("source", window("fetched_at", "1 hour"))
        .agg(
            count("*").alias("fetches"),
            count_if(status == 200).alias("ok"),
            count_if(status == 404).alias("not_found"),
            count_if(status.isNull()).alias("no_answer"),
            count_if(~status.isin(200, 404)).alias("failed"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    write_batch = partial(warehouse.upsert, FETCH_HEALTH)
    return start_stream(
        warehouse, "fetch_health", counts, write_batch, [FETCH_HEALTH], every
    )
