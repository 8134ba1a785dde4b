"""Number formatting for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    format_number,
    lit,
    when,
)

from exemptlake.functions.columns import ColumnOrName, as_column

# Displayed in place of null values.
MISSING_PLACEHOLDER = "—"


def _format_one_decimal(magnitude: Column) -> Column:
    """Format a non-negative double to one decimal place, rounding its exact binary value half-up.

    ``format_number`` rounds half-even. The only exactly representable tie it rounds down is .25.
    """
    adjusted = when(magnitude % 1 == 0.25, magnitude + 0.03125).otherwise(magnitude)
    return call_function("format_number", adjusted, lit("0.0"))


def format_currency(dollars: ColumnOrName) -> Column:
    """Format whole dollars in compact notation: ``$950``, ``$12K``, ``$1.3M`` or ``-$2.5B``."""
    amount = as_column(dollars).cast("double")
    magnitude = F.abs(amount)
    formatted = (
        when(magnitude >= 1e9, concat(_format_one_decimal(magnitude / 1e9), lit("B")))
        .when(magnitude >= 1e6, concat(_format_one_decimal(magnitude / 1e6), lit("M")))
        .when(
            magnitude >= 1e3,
            concat(floor((magnitude + 500) / 1e3).cast("string"), lit("K")),
        )
        .otherwise(floor(magnitude).cast("string"))
    )
    return coalesce(
        concat(when(amount < 0, "-$").otherwise("$"), formatted),
        lit(MISSING_PLACEHOLDER),
    )


def format_percent(
    percent: ColumnOrName, signed: bool = False, missing: str = MISSING_PLACEHOLDER
) -> Column:
    """Format a percentage to one decimal place. ``signed`` prefixes positive values with ``+``."""
    value = as_column(percent).cast("double")
    sign = when(value < 0, "-").when(value > 0, "+" if signed else "").otherwise("")
    return coalesce(
        concat(sign, _format_one_decimal(F.abs(value)), lit("%")), lit(missing)
    )


def format_count(count: ColumnOrName) -> Column:
    """Format an integer with commas as thousands separators."""
    return coalesce(format_number(count, 0), lit(MISSING_PLACEHOLDER))
