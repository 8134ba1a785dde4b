"""Load step 1: ingest landed search pages into the organizations table."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from exemptlake.jobs.ledger import Run, RunTotals, report_rejections
from exemptlake.operators.joins import broadcast_if_few
from exemptlake.operators.merge import merge_arrivals
from exemptlake.schema import ORGANIZATION_FIELDS, ORGANIZATIONS, SEARCH_PAGES
from exemptlake.session import materialize, materialize_with_metrics, meanwhile
from exemptlake.sources.search_pages import (
    HEALTH_CHARITIES,
    LISTING_KEY,
    SearchScope,
    map_organizations,
    scan_search_pages,
    select_accepted_pages,
)
from exemptlake.sources.warehouse import Warehouse

JOB_NAME = "01_search"

# Columns overwritten when a later record arrives for an existing organization.
REFRESHED_COLUMNS = (
    "name",
    "city",
    "state",
    "zipcode",
    "ntee_code",
    "asset_cd",
    "income_cd",
    "tax_period",
)


@dataclass(frozen=True)
class IngestResult:
    """Run totals and, for a dry run, the input counts per state."""

    totals: RunTotals
    state_counts: DataFrame | None = None


def ingest_organizations(
    warehouse: Warehouse,
    pages: DataFrame,
    *,
    state: str | None = None,
    dry_run: bool = False,
    scope: SearchScope = HEALTH_CHARITIES,
    now: datetime | None = None,
) -> IngestResult:
    """Upsert organizations from landed search ``pages``, optionally limited to one ``state``.

    Unparseable records are rejected individually. A record that doesn't fit the table schema
    rejects its entire listing, so a state is never partially refreshed. A dry run writes only to
    the ledger.
    """
    if state:
        scope = replace(scope, states=(state.upper(),))
    run = Run(warehouse, JOB_NAME, now, states=",".join(scope.states), dry_run=dry_run)
    if dry_run:
        counts, (total,) = materialize_with_metrics(
            count_by_state(pages, scope), "sum(records)"
        )
        return IngestResult(run.close(total, 0, status="dry_run"), state_counts=counts)

    records = materialize(map_organizations(scan_search_pages(pages, scope)))
    listings, (written, errored, num_rejected_listings) = materialize_with_metrics(
        listing_outcomes(records),
        "sum(written)",
        "sum(errored)",
        "count_if(NOT accepted)",
    )
    rejected_listings = listings.filter("NOT accepted").selectExpr(
        *LISTING_KEY, "'listing_refused' AS fate"
    )
    records = records.join(
        broadcast_if_few(rejected_listings, num_rejected_listings),
        list(LISTING_KEY),
        "left",
    )
    records = records.withColumn("reason", coalesce("problem", "fate"))

    rejected = records.filter("reason IS NOT NULL")
    accepted = records.filter("reason IS NULL")
    with meanwhile(report_rejections, warehouse, SEARCH_PAGES, rejected):
        changes = upsert_organizations(
            warehouse.read(ORGANIZATIONS), accepted, run.started_at
        )
    warehouse.upsert(ORGANIZATIONS, changes)
    warehouse.compact(ORGANIZATIONS)
    return IngestResult(run.close(written, errored))


def upsert_organizations(
    existing: DataFrame, records: DataFrame, now: datetime
) -> DataFrame:
    """Merge mapped ``records`` with ``existing`` and return the rows to insert or update."""
    incoming = records.selectExpr(
        *ORGANIZATION_FIELDS, "array(fetch_id, position) AS arrival"
    )
    first_seen = when(col("action") == "inserted", now).otherwise(col("first_seen_at"))
    return merge_arrivals(
        existing, incoming, ORGANIZATIONS.key, REFRESHED_COLUMNS
    ).withColumns({"first_seen_at": first_seen, "last_refreshed_at": lit(now)})


def count_by_state(
    pages: DataFrame, scope: SearchScope = HEALTH_CHARITIES
) -> DataFrame:
    """Count the listings, pages and records an ingest would read for each state in ``scope``."""
    counts = (
        select_accepted_pages(pages, scope)
        .groupBy("search_state")
        .agg(
            count_if(col("page") == 0).alias("listings"),
            count("*").alias("pages"),
            F.sum("records").alias("records"),
        )
    )
    states = pages.sparkSession.tvf.explode(lit(list(scope.states))).toDF(
        "search_state"
    )
    return states.join(counts, "search_state", "left").fillna(0)


def listing_outcomes(records: DataFrame) -> DataFrame:
    """Return the acceptance status and record counts of each listing in mapped ``records``."""
    written = when(col("accepted"), col("records") - col("dropped")).otherwise(0)
    return (
        records.groupBy(*LISTING_KEY)
        .agg(
            count("*").alias("records"),
            count_if(col("problem") != "refused").alias("dropped"),
            count_if(col("problem") == "refused").alias("refused"),
        )
        .withColumn("accepted", col("refused") == 0)
        .withColumn("written", written)
        .withColumn("errored", col("records") - col("written"))
    )
