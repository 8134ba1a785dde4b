"""Per-filing financial metrics and the predicates that select filings for reporting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, substring, try_divide, try_subtract

from exemptlake.functions.columns import ColumnOrName, as_column, coalesce_zero

# Minimum revenue for an organization to be classified as large, in dollars.
LARGE_REVENUE_THRESHOLD = 10_000_000
# Minimum total officer compensation for inclusion in reports, in dollars.
MIN_OFFICER_PAY = 50_000


def tax_year(period: ColumnOrName) -> Column:
    """Parse the first four characters of a tax period or date as a year; null if not an integer."""
    return substring(period, 1, 4).try_cast("smallint")


def percent_of(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage rounded to two decimal places, with ties away from zero.

    Uses decimal division because with doubles, 23 / 160 rounds to 14.37% instead of 14.38%.
    Returns null if ``denominator`` is 0.
    """
    amount_type = "decimal(19,0)"
    ratio = try_divide(
        as_column(numerator).cast(amount_type), as_column(denominator).cast(amount_type)
    )
    return (F.round(ratio, 4) * 100).cast("decimal(27,2)")


def surplus(revenue: ColumnOrName, expenses: ColumnOrName) -> Column:
    """Return revenue minus expenses, or null if either is null."""
    return try_subtract(revenue, expenses)


def margin_pct(revenue: ColumnOrName, expenses: ColumnOrName) -> Column:
    """Return the surplus as a percentage of revenue, without clipping. Revenue may be negative."""
    return percent_of(surplus(revenue, expenses), revenue)


def program_rev_pct(program_revenue: ColumnOrName, revenue: ColumnOrName) -> Column:
    """Return program revenue as a percentage of total revenue. Null program revenue counts as 0."""
    return percent_of(coalesce_zero(program_revenue), revenue)


def filing_ratios() -> dict[str, Column]:
    """Return the expressions for the filings table's derived columns, keyed by column name."""
    return {
        "tax_prd_yr": tax_year("tax_prd"),
        "surplus": surplus("totrevenue", "totfuncexpns"),
        "margin_pct": margin_pct("totrevenue", "totfuncexpns"),
        "program_rev_pct": program_rev_pct("prgmservrev", "totrevenue"),
    }


def meets_min_officer_pay(comp_min: int = MIN_OFFICER_PAY) -> Column:
    """Check whether a filing meets the officer compensation threshold for search and export."""
    return col("compnsatncurrofcr") >= comp_min


def in_cohort(
    rev_min: float = LARGE_REVENUE_THRESHOLD, comp_min: int = MIN_OFFICER_PAY
) -> Column:
    """Check whether a filing meets the cohort's revenue and officer compensation thresholds."""
    return (col("totrevenue") >= rev_min) & meets_min_officer_pay(comp_min)


def is_plausible() -> Column:
    """Check that a filing meets the revenue threshold and its margin is null or within +/-100%."""
    return (col("totrevenue") >= LARGE_REVENUE_THRESHOLD) & (
        F.abs(coalesce_zero("margin_pct")) <= 100
    )


def size_band(revenue: ColumnOrName) -> Column:
    """Bucket positive revenue by order of magnitude, using its digit count."""
    return length(as_column(revenue).cast("string"))
