"""Analytics queries that run over full tables with default settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from exemptlake.analytics import (
    commentary,
    finances,
    identities,
    names,
    networks,
    pay,
    quality,
    rosters,
)
from exemptlake.jobs.backfill import backfill_from_json
from exemptlake.plans.tables import read
from exemptlake.schema import (
    AI_ANALYSES,
    FILINGS,
    ORGANIZATIONS,
    PERSONNEL,
    SAVED_SEARCHES,
)


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's long-term revenue growth and maximum drawdown."""
    return finances.revenue_growth(*read(spark, data_dir, FILINGS))


def deficit_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more consecutive years in which an organization ran a deficit."""
    return finances.deficit_streaks(*read(spark, data_dir, FILINGS))


def filing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years between an organization's filings."""
    return finances.filing_gaps(*read(spark, data_dir, FILINGS))


def sector_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and margin quartiles of large organizations by sector and year."""
    return finances.sector_benchmarks(*read(spark, data_dir, FILINGS, ORGANIZATIONS))


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the largest organizations' share of revenue by state and sector."""
    return finances.market_concentration(*read(spark, data_dir, FILINGS, ORGANIZATIONS))


def revenue_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sector's yearly revenue by source, including sources only in the raw JSON."""
    filings, organizations = read(spark, data_dir, FILINGS, ORGANIZATIONS)
    return finances.revenue_mix(backfill_from_json(filings), organizations)


def nearest_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each large organization's five nearest peers by revenue in its state and sector."""
    return finances.nearest_peers(*read(spark, data_dir, FILINGS, ORGANIZATIONS))


def highest_paid_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paid people at large organizations per state and year."""
    return pay.highest_paid_by_state(
        *read(spark, data_dir, PERSONNEL, FILINGS, ORGANIZATIONS)
    )


def peer_pay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each large organization's top pay among peers of the same year, sector and size."""
    return pay.peer_pay_rank(*read(spark, data_dir, PERSONNEL, FILINGS, ORGANIZATIONS))


def raises_despite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find filings with large officer raises and a negative, declining margin."""
    return pay.raises_despite_losses(
        *read(spark, data_dir, PERSONNEL, FILINGS, ORGANIZATIONS)
    )


def officer_pay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each filing's total officer pay with the sum over its listed officers."""
    return pay.officer_pay_reconciliation(*read(spark, data_dir, PERSONNEL, FILINGS))


def pay_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pay at large organizations by year, size and role (e.g. chief executive, clinician)."""
    return pay.pay_by_role(*read(spark, data_dir, PERSONNEL, FILINGS))


def approx_pay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate pay percentiles by year and role."""
    return pay.approx_pay_quantiles(*read(spark, data_dir, PERSONNEL))


def roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report who joined, stayed on or left each roster since the previous one."""
    return rosters.roster_turnover(*read(spark, data_dir, PERSONNEL))


def top_earner_tenures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenures of each organization's successive top earners."""
    return rosters.top_earner_tenures(*read(spark, data_dir, PERSONNEL))


def approx_distinct_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of people by state and year, and overall."""
    return rosters.approx_distinct_people(
        *read(spark, data_dir, PERSONNEL, ORGANIZATIONS)
    )


def frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that appear in at least 1% of a year's rows."""
    return rosters.frequent_titles(*read(spark, data_dir, PERSONNEL))


def resolve_person_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve name variants to one identity per person, with the combined pay history."""
    return identities.resolve_person_identities(*read(spark, data_dir, PERSONNEL))


def shared_people_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of organizations that list the same people in the same year."""
    return networks.shared_people_pairs(*read(spark, data_dir, PERSONNEL))


def executive_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid personnel who changed organizations between consecutive years."""
    return networks.executive_moves(*read(spark, data_dir, PERSONNEL))


def board_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of organizations linked by shared personnel."""
    return networks.board_networks(*read(spark, data_dir, PERSONNEL))


def board_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each organization's centrality in the shared-personnel graph."""
    return networks.board_centrality(*read(spark, data_dir, PERSONNEL))


def fuzzy_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match organization names against the text of each saved search."""
    return names.fuzzy_name_search(
        *read(spark, data_dir, SAVED_SEARCHES, ORGANIZATIONS)
    )


def duplicate_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of organizations in the same city with near-duplicate names."""
    return names.duplicate_organizations(*read(spark, data_dir, ORGANIZATIONS))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate organizations transitively and pick a canonical record per cluster."""
    return names.duplicate_clusters(*read(spark, data_dir, ORGANIZATIONS, FILINGS))


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate organization names nationwide, with rare false negatives."""
    return names.similar_names(*read(spark, data_dir, ORGANIZATIONS))


def analysis_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest filings whose analysis is missing or older than the filing data."""
    return commentary.analysis_backlog(
        *read(spark, data_dir, FILINGS, ORGANIZATIONS, AI_ANALYSES)
    )


def analysis_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize analysis warning flags by year, with the financials of the flagged filings."""
    return commentary.analysis_flag_summary(
        *read(spark, data_dir, AI_ANALYSES, FILINGS)
    )


def raw_json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the stored raw JSON."""
    return quality.raw_json_key_profile(*read(spark, data_dir, FILINGS))


def stale_filing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored amounts that no longer match their filing's raw JSON."""
    return quality.stale_filing_columns(*read(spark, data_dir, FILINGS))


def coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage at each load stage, per state and overall."""
    tables = read(spark, data_dir, ORGANIZATIONS, FILINGS, PERSONNEL, AI_ANALYSES)
    return quality.coverage_funnel(*tables)
