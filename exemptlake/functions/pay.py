"""Column expressions for total compensation and compensation changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_add, try_subtract, when

from exemptlake.functions.columns import ColumnOrName, as_column, coalesce_zero
from exemptlake.functions.finance import percent_of

# Absolute percentage change above which a compensation change is flagged as big.
BIG_CHANGE_PCT = 20


def total_comp(strict: bool = False) -> Column:
    """Sum a personnel row's direct, related-organization and other compensation.

    Returns null if ``compensation`` is null. Nulls in the other two columns are treated as 0
    unless ``strict`` is set, which the export uses to avoid showing an understated total.
    """
    related_comp, other_comp = (
        col(name) if strict else coalesce_zero(name)
        for name in ("related_comp", "other_comp")
    )
    return try_add(try_add("compensation", related_comp), other_comp)


def is_paid(total: ColumnOrName) -> Column:
    """Check whether the total is positive, returning false for null."""
    return coalesce_zero(total) > 0


def comp_change(total: ColumnOrName, prior_total: ColumnOrName) -> dict[str, Column]:
    """Return the change in dollars and, if the prior total is positive, as a percentage."""
    dollar_change = try_subtract(total, prior_total)
    return {
        "comp_change_dollars": dollar_change,
        "comp_change_pct": when(
            as_column(prior_total) > 0, percent_of(dollar_change, prior_total)
        ),
    }


def change_direction(change: ColumnOrName) -> Column:
    """Return ``pos`` for an increase, ``neg`` for a decrease, and '' for zero or null."""
    change = as_column(change)
    return when(change > 0, "pos").when(change < 0, "neg").otherwise("")


def is_big_change(pct_change: ColumnOrName) -> Column:
    """Check whether the absolute percentage change is strictly greater than ``BIG_CHANGE_PCT``."""
    return F.abs(pct_change) > BIG_CHANGE_PCT


def comp_change_flags(
    dollar_change: ColumnOrName, pct_change: ColumnOrName
) -> dict[str, Column]:
    """Return the display classes used to highlight dollar and percentage changes."""
    direction = change_direction(dollar_change)
    return {
        "change_class": direction,
        "pct_class": when(is_big_change(pct_change), "big").otherwise(direction),
    }
