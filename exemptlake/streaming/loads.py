"""Streaming filing and personnel loads that produce the same final rows as the batch jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from exemptlake.jobs.filings import judge_documents, upsert_filings
from exemptlake.jobs.ledger import clock, report_rejections
from exemptlake.jobs.personnel import (
    extract_incoming_personnel,
    find_bad_members,
    build_filer_index,
    classify_archive_members,
)
from exemptlake.operators.merge import assign_ids, merge_arrivals
from exemptlake.schema import (
    FILINGS,
    ORG_DOCUMENTS,
    ORGANIZATIONS,
    PERSONNEL,
    RETURN_ARCHIVES,
    Table,
)
from exemptlake.session import materialize
from exemptlake.sources.archives import RECENT_ARCHIVES, ArchiveScope
from exemptlake.sources.warehouse import Warehouse
from exemptlake.streaming.arrivals import start_stream

# Single-row table with the maximum personnel id before the personnel stream first started.
PERSONNEL_STREAM_START = Table("personnel_stream_start", {"id": "bigint"}, key=("id",))


def stream_filing_upserts(
    warehouse: Warehouse,
    documents: DataFrame,
    every: str | None = None,
    now: datetime | None = None,
) -> StreamingQuery:
    """Upsert filings for existing organizations from a stream of organization documents.

    A late-arriving document never overwrites a newer one, and ids are stable once written.
    """

    def write_batch(batch: DataFrame) -> None:
        validated = materialize(judge_documents(batch, warehouse.read(ORGANIZATIONS)))
        report_rejections(
            warehouse, ORG_DOCUMENTS, validated.filter("reason IS NOT NULL")
        )
        existing = warehouse.read(FILINGS)
        max_id = warehouse.greatest_id(FILINGS)
        accepted = validated.filter("reason IS NULL")
        warehouse.upsert(
            FILINGS, upsert_filings(existing, accepted, max_id, clock(now))
        )

    return start_stream(
        warehouse, "filing_upserts", documents, write_batch, [FILINGS], every
    )


def _get_or_init_start_id(warehouse: Warehouse) -> int:
    if warehouse.folders(PERSONNEL_STREAM_START):
        return warehouse.greatest_id(PERSONNEL_STREAM_START)
    max_id = warehouse.greatest_id(PERSONNEL)
    warehouse.replace(
        PERSONNEL_STREAM_START, warehouse.spark.range(max_id, max_id + 1, 1, 1)
    )
    return max_id


def stream_personnel(
    warehouse: Warehouse,
    archives: DataFrame,
    every: str | None = None,
    scope: ArchiveScope = RECENT_ARCHIVES,
    now: datetime | None = None,
) -> StreamingQuery:
    """Load personnel from incoming archives, using a startup snapshot of organizations and filings.

    A return counts as already loaded only if its personnel predate the stream's first start, so an
    amendment in a later batch still adds people. If an archive that sorts earlier arrives late, its
    record for a person replaces the streamed one and keeps the same id.
    """
    start_id = _get_or_init_start_id(warehouse)
    is_streamed = col("id") > start_id
    organizations, filings, personnel = map(
        warehouse.read, (ORGANIZATIONS, FILINGS, PERSONNEL)
    )
    filers = materialize(
        build_filer_index(organizations, filings, personnel.filter(~is_streamed))
    )

    def write_batch(batch: DataFrame) -> None:
        members = materialize(classify_archive_members(batch, filers, scope))
        report_rejections(warehouse, RETURN_ARCHIVES, find_bad_members(members))
        streamed = warehouse.read(PERSONNEL).filter(is_streamed)
        changes = merge_arrivals(
            streamed, extract_incoming_personnel(members), PERSONNEL.unique
        )
        max_id = warehouse.greatest_id(PERSONNEL, at_least=start_id)
        changes_with_ids = assign_ids(changes, max_id, PERSONNEL.unique)
        warehouse.upsert(
            PERSONNEL, changes_with_ids.withColumn("ingested_at", lit(clock(now)))
        )

    return start_stream(
        warehouse, "personnel", archives, write_batch, [PERSONNEL], every
    )
