"""Filing history, latest filing and revenue trend reports for each organization.

An EIN has at most one filing per tax period, so windows partitioned by EIN are bounded by the
number of periods and need no skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, current_date, lag, lead, lit, row_number, year

from exemptlake.functions.finance import is_plausible
from exemptlake.operators.ordering import first_per_group, sort_columns
from exemptlake.schema import AI_ANALYSES, FILINGS, ORGANIZATIONS
from exemptlake.sources.warehouse import Warehouse

LATEST_FIRST_ORDER = ("-tax_prd_yr", "-tax_prd")
TREND_LOOKBACK_YEARS = 5

# Summary metrics included wherever a filing is displayed.
FILING_METRIC_COLUMNS = (
    "tax_prd_yr",
    "form_type",
    "totrevenue",
    "totfuncexpns",
    "surplus",
    "margin_pct",
    "totassetsend",
    "netassetsend",
    "noemployees",
    "prgmservrev",
    "program_rev_pct",
)


def _history_window() -> WindowSpec:
    return Window.partitionBy("ein").orderBy(*sort_columns(LATEST_FIRST_ORDER))


def latest_per_ein(filings: DataFrame) -> DataFrame:
    """Return the latest filing for each EIN, by tax year and then tax period."""
    return first_per_group(filings, ["ein"], LATEST_FIRST_ORDER)


def yearly_filings(filings: DataFrame) -> DataFrame:
    """Deduplicate filings by EIN and year, keeping the latest if a fiscal year change created two.

    The result stays partitioned by EIN, so downstream windows by EIN need no additional shuffle.
    """
    is_superseded = (
        lag("tax_prd_yr").over(_history_window()).eqNullSafe(col("tax_prd_yr"))
    )
    return (
        filings.withColumn("superseded", is_superseded)
        .filter("NOT superseded")
        .drop("superseded")
    )


def filing_history(filings: DataFrame) -> DataFrame:
    """Rank filings newest first per EIN and add the previous filing's revenue and margin.

    The previous filing may be from the same year or several years earlier.
    """
    return filings.select(
        "ein",
        "tax_prd",
        row_number().over(_history_window()).alias("position"),
        col("id").alias("filing_id"),
        *FILING_METRIC_COLUMNS,
        col("compnsatncurrofcr").alias("total_officer_comp_filing"),
        lead("totrevenue").over(_history_window()).alias("prev_yr_revenue"),
        lead("margin_pct").over(_history_window()).alias("prior_yr_margin"),
    )


def with_prior_margin(filings: DataFrame) -> DataFrame:
    """Add ``prior_yr_margin``, the margin of the EIN's previous filing."""
    return filings.withColumn(
        "prior_yr_margin", lead("margin_pct").over(_history_window())
    )


def latest_plausible_filings(filings: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return each stored organization's name, location and latest plausible filing.

    Falls back to an older filing if the latest one is implausible.
    """
    latest = latest_per_ein(filings.filter(is_plausible()).drop("city", "state"))
    org_details = organizations.select("ein", "name", "city", "state", "ntee_code")
    return latest.withColumnRenamed("id", "filing_id").join(org_details, "ein")


def latest_filings(
    filings: DataFrame, organizations: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Left-join ``latest_plausible_filings`` to the latest analysis of each filing."""
    analysis_columns = ("insights", "outlook", "flags")
    latest_analyses = first_per_group(analyses, ["filing_id"], ["-id"]).select(
        "filing_id", *analysis_columns
    )
    return (
        latest_plausible_filings(filings, organizations)
        .join(latest_analyses, "filing_id", "left")
        .select(
            "name",
            "city",
            "state",
            "ntee_code",
            "ein",
            "filing_id",
            *FILING_METRIC_COLUMNS,
            *analysis_columns,
        )
    )


def revenue_trend(
    filings: DataFrame, organizations: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Return recent filings of stored organizations with the previous filing's revenue.

    The lookback starts five years before ``as_of_year`` (default: the current year). Older filings
    are filtered out first, so an EIN's earliest row has a null previous revenue.
    """
    reference_year = lit(as_of_year) if as_of_year else year(current_date())
    metric_columns = (
        "tax_prd_yr",
        "totrevenue",
        "totfuncexpns",
        "surplus",
        "margin_pct",
    )
    prev_revenue = lead("totrevenue").over(_history_window()).alias("prev_yr_revenue")
    start_year = reference_year - TREND_LOOKBACK_YEARS
    return (
        filings.filter(col("tax_prd_yr") >= start_year)
        # Implied by the filter above, but enables pruning when the table isn't partitioned by year.
        .filter(col("tax_prd") >= start_year.cast("string"))
        .select("ein", "tax_prd", *metric_columns, prev_revenue)
        .join(organizations, "ein")
        .select("ein", "tax_prd", "name", "state", *metric_columns, "prev_yr_revenue")
    )


def register_latest_filings(warehouse: Warehouse) -> DataFrame:
    """Register ``latest_filings`` as temp view ``v_latest_filings`` in the warehouse's session."""
    view = latest_filings(*map(warehouse.read, (FILINGS, ORGANIZATIONS, AI_ANALYSES)))
    view.createOrReplaceTempView("v_latest_filings")
    return view


def register_revenue_trend(
    warehouse: Warehouse, as_of_year: int | None = None
) -> DataFrame:
    """Register ``revenue_trend`` as temp view ``v_revenue_trend`` in the warehouse's session."""
    view = revenue_trend(
        warehouse.read(FILINGS), warehouse.read(ORGANIZATIONS), as_of_year
    )
    view.createOrReplaceTempView("v_revenue_trend")
    return view
