"""Small helpers shared by the other expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def coalesce_zero(col: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(col, lit(0))


def coalesce_empty(col: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(col, lit(""))
