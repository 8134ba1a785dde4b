"""Data quality reports on table completeness and on changes masked by the load rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.finance import (
    LARGE_REVENUE_THRESHOLD,
    MIN_OFFICER_PAY,
    in_cohort,
    is_plausible,
)
from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.functions.json_values import (
    variant_struct_type,
    json_type,
    coerce_amount,
    truncate_to_integer,
)
from exemptlake.functions.pay import total_comp
from exemptlake.jobs.filings import REFRESHED
from exemptlake.operators.ordering import OrderedGroups
from exemptlake.schema import FILING_FIELDS
from exemptlake.session import materialize
from exemptlake.sources.returns import explode_officers

# Amount columns that are not updated when a filing is refetched.
UNREFRESHED_AMOUNTS = tuple(
    name
    for name, data_type in FILING_FIELDS.items()
    if data_type == "bigint" and name not in REFRESHED
)
# Columns populated by every load, as opposed to those that require a backfill.
_LOADED_COLUMNS = ("id", *FILING_FIELDS, "ingested_at")


def raw_json_key_profile(filings: DataFrame) -> DataFrame:
    """Profile top-level raw JSON keys by type to help choose fields to promote to columns."""
    return (
        with_parsed_json(filings, "members", "raw_json", as_type="map<string, variant>")
        .select("tax_prd_yr", explode("members").alias("json_key", "value"))
        .groupBy("json_key", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("filings"),
            F.min("tax_prd_yr").alias("first_year"),
            F.max("tax_prd_yr").alias("last_year"),
        )
        .withColumn("is_column", col("json_key").isin(*_LOADED_COLUMNS))
    )


def stale_filing_columns(filings: DataFrame) -> DataFrame:
    """Find stored amounts that differ from the raw JSON because a refresh did not update them.

    ``changes_cohort`` flags stale officer compensation that affects a filing's membership in the
    reporting cohort.
    """
    comparisons = [
        struct(
            lit(name).alias("column_name"),
            col(name).alias("stored_value"),
            truncate_to_integer(coerce_amount(f"fields.{name}"), "bigint").alias(
                "json_value"
            ),
        )
        for name in UNREFRESHED_AMOUNTS
    ]
    stored_meets_min, json_meets_min = (
        coalesce_zero(column) >= MIN_OFFICER_PAY
        for column in ("stored_value", "json_value")
    )
    changes_cohort = (
        (col("column_name") == "compnsatncurrofcr")
        & (coalesce_zero("totrevenue") >= LARGE_REVENUE_THRESHOLD)
        & (stored_meets_min != json_meets_min)
    )
    return (
        with_parsed_json(
            filings,
            "fields",
            "raw_json",
            as_type=variant_struct_type(UNREFRESHED_AMOUNTS),
        )
        .select(
            col("id").alias("filing_id"),
            "totrevenue",
            inline(when(col("fields").isNotNull(), array(*comparisons))),
        )
        .filter("stored_value IS DISTINCT FROM json_value")
        .withColumn("changes_cohort", changes_cohort)
        .drop("totrevenue")
    )


def coverage_funnel(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    analyses: DataFrame,
) -> DataFrame:
    """Count the organizations that reached each pipeline stage, per state and in total."""
    filing_coverage = filings.groupBy("ein").agg(
        lit(1).alias("with_filings"),
        F.max(is_plausible().cast("int")).alias("with_plausible"),
        F.max(in_cohort().cast("int")).alias("with_cohort"),
    )
    personnel_coverage = personnel.groupBy("ein").agg(
        lit(1).alias("with_personnel"),
        count_distinct("tax_prd_yr").alias("loaded_years"),
        count("*").alias("personnel_rows"),
    )
    analysis_coverage = analyses.select("ein", lit(1).alias("with_analysis")).distinct()
    metrics = (
        "organizations",
        "with_filings",
        "with_plausible",
        "with_cohort",
        "with_personnel",
        "with_analysis",
        "loaded_years",
        "personnel_rows",
    )
    agg_exprs = [coalesce_zero(F.sum(metric)).alias(metric) for metric in metrics]
    state_counts = materialize(
        organizations.select("ein", "state", lit(1).alias("organizations"))
        .join(filing_coverage, "ein", "left")
        .join(personnel_coverage, "ein", "left")
        .join(analysis_coverage, "ein", "left")
        .groupBy("state")
        .agg(*agg_exprs)
    )
    # Unlike a rollup, a global aggregate returns a total row even when there are no organizations.
    grand_total = state_counts.agg(*agg_exprs).withColumn("is_total", lit(True))
    return state_counts.select(lit(False).alias("is_total"), "*").unionByName(
        grand_total, True
    )


def organization_versions(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of name, location and sector from mapped search records.

    Upserts overwrite these attributes in the stored table. Each version is valid from its first
    observation until the next version starts. Reverting to earlier values creates a new version.
    """
    tracked_attrs = struct("name", "city", "state", "ntee_code")
    valid_ein = when(col("problem").isNull(), col("ein")).alias("ein")
    observations = materialize(
        records.select(
            valid_ein,
            "fetch_id",
            "position",
            "fetched_at",
            tracked_attrs.alias("tracked"),
        )
    ).filter("ein IS NOT NULL")
    is_new_version = expr("int(tracked IS DISTINCT FROM before)")
    versions = (
        OrderedGroups.of(observations, ["ein"], ["fetch_id", "position"])
        .previous("tracked", "before")
        .running_total(is_new_version, "version_no")
        .rows.groupBy("ein", "version_no", "tracked")
        .agg(
            count("*").alias("sightings"),
            F.min(when(is_new_version == 1, col("fetched_at"))).alias("valid_from"),
        )
    )
    end_times = versions.selectExpr(
        "ein", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    return versions.join(end_times, ["ein", "version_no"], "left").select(
        "ein",
        col("version_no").cast("int"),
        "tracked.*",
        "sightings",
        "valid_from",
        "valid_to",
    )


def amended_return_changes(returns: DataFrame) -> DataFrame:
    """Diff the first and last return per EIN and year for added or dropped people and pay changes.

    The personnel load keeps the first record it receives, so these changes appear nowhere else.
    """
    return_keys = ["ein", "tax_year"]
    file_id_cols = ["first_file_id", "last_file_id"]
    valid_returns = materialize(returns).filter(
        "ein IS NOT NULL AND tax_year IS NOT NULL AND NOT bad_number AND size(people) > 0"
    )
    files_to_compare = (
        valid_returns.groupBy(*return_keys)
        .agg(
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
        )
        .filter("first_file_id < last_file_id")
        .select(*file_id_cols, explode(array(*file_id_cols)).alias("file_id"))
    )

    def get_total_comp(id_col: str):
        return min_by(
            total_comp(), when(col("file_id") == col(id_col), col("position"))
        )

    change_kind = (
        when(col("first_total").isNull(), "added")
        .when(col("last_total").isNull(), "dropped")
        .otherwise("pay_changed")
    )
    person_keys = [*return_keys, "person_name", "title"]
    return (
        explode_officers(valid_returns.join(files_to_compare, "file_id"))
        .groupBy(*person_keys, *file_id_cols)
        .agg(
            get_total_comp("first_file_id").alias("first_total"),
            get_total_comp("last_file_id").alias("last_total"),
        )
        .filter("first_total IS DISTINCT FROM last_total")
        .select(
            *person_keys,
            change_kind.alias("change_kind"),
            *file_id_cols,
            "first_total",
            "last_total",
        )
    )
