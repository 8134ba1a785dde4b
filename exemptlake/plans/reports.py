"""Standard report queries with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exemptlake.plans.tables import AS_OF, open_warehouse, read
from exemptlake.reports import filings, organizations, personnel, profiles, search
from exemptlake.schema import (
    FILINGS,
    ORGANIZATIONS,
    PERSONNEL,
    PROFILE_REQUESTS,
    SAVED_SEARCHES,
)
from exemptlake.session import new_scratch_path
from exemptlake.sources.exports import write_json

_CORE_TABLES = (ORGANIZATIONS, FILINGS, PERSONNEL)


def search_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 2,000 largest organizations by latest qualifying year to JSON and return them."""
    results = search.search_organizations(
        *read(spark, data_dir, ORGANIZATIONS, FILINGS)
    )
    return write_json(results, new_scratch_path(spark, "search-json"))


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the state, sector letter, year and revenue range facets to JSON and return them."""
    facets = search.search_facets(*read(spark, data_dir, *_CORE_TABLES))
    return write_json(facets, new_scratch_path(spark, "facets-json"))


def saved_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of every saved search."""
    tables = read(spark, data_dir, SAVED_SEARCHES, ORGANIZATIONS, FILINGS)
    return search.saved_search_results(*tables)


def facet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search hits for every combination of state, sector and year."""
    return search.facet_counts(*read(spark, data_dir, ORGANIZATIONS, FILINGS))


def revenue_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 41 revenue filter thresholds with the match count for each."""
    return search.revenue_stops(*read(spark, data_dir, FILINGS))


def organization_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each organization's normalized name and sector labels."""
    return organizations.organization_labels(*read(spark, data_dir, ORGANIZATIONS))


def filing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each filing's year, surplus, margin and program revenue share."""
    (filings_df,) = read(spark, data_dir, FILINGS)
    return filings_df.select("id", "ein", "tax_prd", *FILINGS.derived())


def filing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all filings, ranked newest first per EIN, with the previous revenue and margin."""
    return filings.filing_history(*read(spark, data_dir, FILINGS))


def latest_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``v_latest_filings``: each large organization's latest plausible filing."""
    return filings.register_latest_filings(open_warehouse(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``v_revenue_trend``: recent filings with the previous filing's revenue."""
    return filings.register_revenue_trend(open_warehouse(spark, data_dir), AS_OF.year)


def personnel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed person's total pay and the change from their previous record."""
    return personnel.personnel_changes(*read(spark, data_dir, PERSONNEL))


def top_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-paid people per organization and year."""
    return personnel.top_paid(*read(spark, data_dir, PERSONNEL))


def organization_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each organization's nested profile: identity, filings and the latest year's roster."""
    return profiles.organization_profiles(*read(spark, data_dir, *_CORE_TABLES))


def answer_profile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active filing and roster totals for each landed profile request."""
    return profiles.answer_profile_requests(
        *read(spark, data_dir, PROFILE_REQUESTS, *_CORE_TABLES)
    )


def summary_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each organization's latest revenue, margin, headcount and officer pay for display."""
    return profiles.summary_cards(*read(spark, data_dir, *_CORE_TABLES))


def roster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each organization's latest roster for display and flag large pay changes."""
    return profiles.roster_report(*read(spark, data_dir, *_CORE_TABLES))


def analyst_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a plain-text brief of finances and top pay for each organization."""
    return profiles.analyst_briefs(*read(spark, data_dir, *_CORE_TABLES))
