"""Read-only queries that inspect landed input and preview the results of loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exemptlake.analytics import crawling, quality
from exemptlake.jobs import filings, organizations, personnel
from exemptlake.plans.tables import AS_OF, read
from exemptlake.schema import (
    FILINGS,
    ORG_DOCUMENTS,
    ORGANIZATIONS,
    PERSON_FIELDS,
    PERSONNEL,
    PROFILE_REQUESTS,
    RETURN_ARCHIVES,
    RETURN_FILES,
    SEARCH_PAGES,
)
from exemptlake.sources import archives, documents, returns, search_pages


def _read_search_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_pages.scan_search_pages(*read(spark, data_dir, SEARCH_PAGES))


def _read_mapped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return search_pages.map_organizations(_read_search_records(spark, data_dir))


def _read_parsed_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return returns.parse_return_files(*read(spark, data_dir, RETURN_FILES))


def _build_filer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return personnel.build_filer_index(
        *read(spark, data_dir, ORGANIZATIONS, FILINGS, PERSONNEL)
    )


def _build_enrichment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return filings.unenriched_orgs(*read(spark, data_dir, ORGANIZATIONS, FILINGS))


def scan_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per organization record on search pages accepted by the pagination rules."""
    return _read_search_records(spark, data_dir).drop("record", "fetched_at")


def map_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map search records to typed organization rows with their validation errors."""
    return _read_mapped_records(spark, data_dir).drop("fetched_at")


def search_listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the records that ingestion would write or drop for each state listing."""
    return organizations.listing_outcomes(_read_mapped_records(spark, data_dir))


def organization_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's name, location and sector history across crawls."""
    return quality.organization_versions(_read_mapped_records(spark, data_dir))


def scan_filing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per raw filing in the organization documents, including its JSON."""
    return documents.scan_filing_documents(*read(spark, data_dir, ORG_DOCUMENTS)).drop(
        "element"
    )


def map_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw filings to typed rows, flagging those that violate table constraints."""
    raw_filings = documents.scan_filing_documents(*read(spark, data_dir, ORG_DOCUMENTS))
    return documents.map_filings(raw_filings)


def filing_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts that changed between the first and last fetch of each filing."""
    return crawling.filing_restatements(map_filings(spark, data_dir))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations whose latest document request failed and should be retried."""
    return crawling.refetch_worklist(
        *read(spark, data_dir, ORG_DOCUMENTS, ORGANIZATIONS)
    )


def personnel_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List cohort years with missing returns and the number of profile requests affected."""
    tables = read(spark, data_dir, ORGANIZATIONS, FILINGS, PERSONNEL, PROFILE_REQUESTS)
    return crawling.personnel_backlog(*tables)


def enrichment_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return organizations that have no filings yet, numbered in fetch order."""
    return filings.number_worklist(_build_enrichment_worklist(spark, data_dir))


def enrichment_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the filings enrichment would write or drop per organization without filings."""
    (org_documents,) = read(spark, data_dir, ORG_DOCUMENTS)
    return filings.enrichment_outcomes(
        org_documents, _build_enrichment_worklist(spark, data_dir), AS_OF
    )


def select_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which return archives a load would read, with skip reasons for the rest."""
    return archives.select_archives(*read(spark, data_dir, RETURN_ARCHIVES))


def scan_zip_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text or error for each member of the selected ZIP archives."""
    members = archives.scan_zip_members(*read(spark, data_dir, RETURN_ARCHIVES))
    return members.drop("archive_year", "suffix")


def parse_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the filer, tax year and personnel count from each extracted XML return."""
    return returns.parse_return_files(
        *read(spark, data_dir, RETURN_FILES), with_people=False
    )


def explode_officers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode extracted returns into one row per named person, with typed pay, hours and flags."""
    officers = returns.explode_officers(_read_parsed_returns(spark, data_dir))
    return officers.select("file_id", "position", "ein", "tax_year", *PERSON_FIELDS)


def return_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each extracted return to a stored filing, or report why a load would skip it."""
    classified = personnel.classify_returns(
        _read_parsed_returns(spark, data_dir), _build_filer_index(spark, data_dir)
    )
    return classified.select("file_id", "ein", "tax_year", "outcome", "filing_id")


def archive_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive members by personnel load outcome, per archive and in total."""
    (return_archives,) = read(spark, data_dir, RETURN_ARCHIVES)
    return personnel.archive_load_counts(
        return_archives, _build_filer_index(spark, data_dir)
    )


def amended_return_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List personnel additions, removals and pay changes in amended returns."""
    return quality.amended_return_changes(_read_parsed_returns(spark, data_dir))
