"""Reports on personnel pay and pay changes between consecutive records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from exemptlake.functions.finance import in_cohort
from exemptlake.functions.pay import comp_change, is_paid, total_comp
from exemptlake.operators.joins import prefilter_by_batch_keys
from exemptlake.operators.ordering import OrderedGroups, top_k_per_group
from exemptlake.reports.filings import FILING_METRIC_COLUMNS, with_prior_margin
from exemptlake.reports.organizations import IDENTITY_COLUMNS, select_identity_columns
from exemptlake.session import materialize

PERSON_KEY = ("person_name", "ein")
CAREER_ORDER = ("tax_prd_yr", "title", "personnel_id")
ROSTER_KEY = ("ein", "tax_prd_yr")
PAY_RANK_ORDER = ("-total_comp", "person_name", "title", "personnel_id")
EXPORT_ORDER = ("ein", "-tax_prd_yr", *PAY_RANK_ORDER)
TOP_PAID_LIMIT = 20

ROLE_COLUMNS = (
    "person_name",
    "title",
    "hours_per_week",
    "is_officer",
    "is_key_employee",
)
PAY_COLUMNS = (
    "base_comp",
    "related_comp",
    "other_comp",
    "total_comp",
    "prior_yr_total_comp",
    "comp_change_dollars",
    "comp_change_pct",
)


def with_total_pay(personnel: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``total_comp`` and rename personnel columns to their report names."""
    return personnel.withColumn("total_comp", total_comp(strict)).withColumnsRenamed(
        {"id": "personnel_id", "compensation": "base_comp"}
    )


def with_pay_changes(
    pay_records: DataFrame, then_join: DataFrame | None = None, on: Sequence[str] = ()
) -> DataFrame:
    """Add each person's previous total pay and pay change to the output of ``with_total_pay``.

    People are keyed by exact name and EIN. The previous record may be years older, or for another
    title in the same year. If given, ``then_join`` (a table with a few rows per EIN) is joined on
    the ``on`` columns without reshuffling the pay records (see ``OrderedGroups.join``).
    """
    total_column = "total_comp"
    prior_column = "prior_yr_total_comp"
    pay_histories = OrderedGroups.of(pay_records, PERSON_KEY, CAREER_ORDER)
    if then_join is None:
        with_prior_pay = pay_histories.previous(total_column, prior_column).rows
    else:
        with_prior_pay = (
            pay_histories.bundled(["ein"])
            .previous(total_column, prior_column)
            .join(then_join, on)
        )
    return with_prior_pay.withColumns(comp_change(total_column, prior_column))


def with_roster_position(pay_records: DataFrame) -> DataFrame:
    """Add ``position``, the pay rank per EIN and year, to the output of ``with_total_pay``."""
    ranked = (
        OrderedGroups.of(pay_records, ROSTER_KEY, PAY_RANK_ORDER)
        .row_number("position")
        .rows
    )
    return ranked.withColumn("position", col("position").cast("int"))


def personnel_changes(personnel: DataFrame) -> DataFrame:
    """Return the pay, pay change and roster position for each personnel record."""
    pay_records = with_total_pay(
        personnel.drop("filing_id", "ingested_at", "first_arrival")
    )
    changes = with_pay_changes(with_roster_position(pay_records))
    return changes.select(
        "personnel_id", *ROSTER_KEY, "position", *ROLE_COLUMNS, *PAY_COLUMNS
    )


def top_paid(personnel: DataFrame, k: int = TOP_PAID_LIMIT) -> DataFrame:
    """Return the top ``k`` records by pay per organization and year, with the paid headcount."""
    paid_personnel = with_total_pay(personnel).filter(
        "total_comp > 0 AND ein IS NOT NULL AND tax_prd_yr IS NOT NULL"
    )
    paid_counts = paid_personnel.groupBy(*ROSTER_KEY).agg(
        count("*").alias("paid_people")
    )
    return (
        top_k_per_group(paid_personnel, ROSTER_KEY, PAY_RANK_ORDER, k)
        .select(
            *ROSTER_KEY,
            "position",
            "personnel_id",
            "person_name",
            "title",
            "total_comp",
        )
        .join(paid_counts, list(ROSTER_KEY))
    )


def top_pay_by_filing(personnel: DataFrame) -> DataFrame:
    """Return the maximum total pay (``top_pay``) for each filing (``id``) with paid personnel."""
    return (
        personnel.groupBy(col("filing_id").alias("id"))
        .agg(F.max(total_comp()).alias("top_pay"))
        .filter("top_pay > 0")
    )


def personnel_export(
    personnel: DataFrame,
    filings: DataFrame,
    organizations: DataFrame,
    only: str = "true",
) -> DataFrame:
    """Return personnel on cohort filings with filing metrics, prior margin and pay changes.

    Prior values are computed before filtering, so they may come from a year when the organization
    was too small for the cohort. ``only`` is an additional SQL predicate on the filings.
    """
    metric_columns = list(FILING_METRIC_COLUMNS)
    metric_columns.insert(metric_columns.index("margin_pct") + 1, "prior_yr_margin")
    cohort = materialize(
        with_prior_margin(filings.drop("org_name"))
        .filter(in_cohort() & expr(only))
        .join(select_identity_columns(organizations), "ein")
        .select(
            *IDENTITY_COLUMNS,
            col("id").alias("filing_id"),
            *metric_columns,
            col("compnsatncurrofcr").alias("total_officer_comp_filing"),
        )
    )
    # Pay histories never span EINs, so EINs with no personnel to export can skip the sort.
    filing_keys = personnel.select("ein", "filing_id").distinct()
    cohort_eins = materialize(
        filing_keys.join(cohort, "filing_id", "left_semi").select("ein")
    )
    filtered_personnel = prefilter_by_batch_keys(
        personnel, cohort_eins, ["ein"], only_if_cheap=True
    )
    pay_records = with_total_pay(filtered_personnel, strict=True)
    return with_pay_changes(pay_records, then_join=cohort, on=["filing_id"]).select(
        "personnel_id",
        *cohort.columns,
        *ROLE_COLUMNS,
        is_paid("total_comp").alias("is_paid"),
        *PAY_COLUMNS,
    )
