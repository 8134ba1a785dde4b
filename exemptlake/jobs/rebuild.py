"""Run all load jobs in sequence, from landed input to the personnel report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from exemptlake.jobs.backfill import backfill_filing_fields
from exemptlake.jobs.export import export_personnel_csv
from exemptlake.jobs.filings import enrich_filings
from exemptlake.jobs.organizations import ingest_organizations
from exemptlake.jobs.personnel import load_personnel
from exemptlake.schema import ORG_DOCUMENTS, RETURN_ARCHIVES, SEARCH_PAGES
from exemptlake.sources.warehouse import Warehouse


def rebuild_from_landing(
    warehouse: Warehouse,
    landing: Warehouse,
    export_path: str,
    now: datetime | None = None,
) -> DataFrame:
    """Build the ``warehouse`` tables from the ``landing`` tables and export the personnel report.

    Parent tables are written before child tables. The jobs share state only through those tables
    and skip completed work, so an interrupted rebuild can simply be rerun.
    """
    ingest_organizations(warehouse, landing.read(SEARCH_PAGES), now=now)
    enrich_filings(warehouse, landing.read(ORG_DOCUMENTS), now=now)
    backfill_filing_fields(warehouse)
    load_personnel(warehouse, landing.read(RETURN_ARCHIVES), now=now)
    return export_personnel_csv(warehouse, export_path)
