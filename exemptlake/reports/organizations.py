"""Organization identity columns and labels used in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exemptlake.functions.columns import coalesce_empty
from exemptlake.functions.sectors import detail_label, facet_label, ntee_letter

IDENTITY_COLUMNS = ("ein", "org_name", "org_city", "org_state", "ntee_code")


def select_identity_columns(organizations: DataFrame) -> DataFrame:
    """Select ``IDENTITY_COLUMNS``. Reports use these instead of a filing's name and location."""
    return organizations.select("ein", "name", "city", "state", "ntee_code").toDF(
        *IDENTITY_COLUMNS
    )


def with_sector(filings: DataFrame, organizations: DataFrame) -> DataFrame:
    """Inner-join filings to organizations to add ``ntee_letter``, which is '' if unknown."""
    sector_letter = coalesce_empty(ntee_letter("ntee_code")).alias("ntee_letter")
    return filings.join(organizations.select("ein", sector_letter), "ein")


def organization_labels(organizations: DataFrame) -> DataFrame:
    """Return each organization's normalized name, sector letter and sector display labels."""
    return organizations.select(
        "ein",
        "name_normalized",
        ntee_letter("ntee_code").alias("ntee_letter"),
        facet_label("ntee_code").alias("facet_label"),
        detail_label("ntee_code").alias("detail_label"),
    )
