"""Crawler backlogs and change detection across repeated fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    expr,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    when,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.finance import in_cohort
from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.schema import FILING_FIELDS

_AMOUNT_COLUMNS = tuple(
    name for name, dtype in FILING_FIELDS.items() if dtype == "bigint"
)


def refetch_worklist(documents: DataFrame, organizations: DataFrame) -> DataFrame:
    """Return stored organizations whose latest document request failed with a retryable error.

    Enrichment treats a failed request as an organization with no filings and records no error, so
    these failures are not reported anywhere else. ``reason`` is ``no_answer``, ``http_error`` or
    ``unreadable``. A 404 is not retried: it means the source has no record of the organization.
    """
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_answer")
        .when(status == 404, lit(None))
        .when(status != 200, "http_error")
        .when(col("members").isNull(), "unreadable")
    )
    return (
        with_parsed_json(documents, "members", "body", as_type="map<string, boolean>")
        .select("ein", "fetch_id", "fetched_at", "http_status", reason.alias("reason"))
        .groupBy("ein")
        .agg(
            F.max(struct("fetch_id", "fetched_at", "http_status", "reason")).alias(
                "last"
            ),
            expr("max(fetched_at) FILTER (WHERE reason IS NULL) AS last_answered_at"),
        )
        .select("ein", "last.*", "last_answered_at")
        .filter("reason IS NOT NULL")
        .join(organizations, "ein", "left_semi")
    )


def filing_restatements(mapped_filings: DataFrame) -> DataFrame:
    """Return the amounts that changed between the first and last fetch of each filing.

    An upsert keeps only one of the two values, so restatements are not visible in the target table.
    Documents that the load drops for containing a rejected filing are excluded. If a document lists
    the same period twice, its last entry is used.
    """
    has_rejected_filing = bool_or("refused").over(Window.partitionBy("fetch_id"))
    version = struct("fetch_id", *_AMOUNT_COLUMNS)
    stack_args = ", ".join(
        f"'{name}', first.{name}, last.{name}" for name in _AMOUNT_COLUMNS
    )
    return (
        mapped_filings.withColumn("is_dropped", has_rejected_filing)
        .filter("NOT is_dropped")
        .groupBy("ein", "tax_prd")
        .agg(
            min_by(version, struct("fetch_id", -col("position"))).alias("first"),
            max_by(version, struct("fetch_id", "position")).alias("last"),
        )
        .selectExpr(
            "ein",
            "tax_prd",
            f"stack({len(_AMOUNT_COLUMNS)}, {stack_args}) AS (column_name, first_amount, last_amount)",
            "first.fetch_id AS first_fetch_id",
            "last.fetch_id AS last_fetch_id",
        )
        .filter("first_amount IS DISTINCT FROM last_amount")
    )


def personnel_backlog(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return the years in which a stored organization is in the cohort but has no personnel loaded.

    These years have empty rosters in profiles and are missing from the export. The ``requests``
    column counts distinct profile requests that got an empty roster, to prioritize the backfill.
    """
    filing_years = filings.groupBy("ein", "tax_prd_yr").agg(
        F.min("id").alias("filing_id"),
        F.max(when(in_cohort(), col("totrevenue"))).alias("totrevenue"),
    )
    latest_years = filings.groupBy("ein").agg(F.max("tax_prd_yr").alias("latest_year"))
    request_counts = (
        requests.groupBy("ein", nullif("tax_year", lit(0)).alias("asked_year"))
        .agg(count_distinct("request_id").alias("requests"))
        .join(latest_years, "ein")
        .groupBy("ein", coalesce("asked_year", "latest_year").alias("tax_prd_yr"))
        .agg(F.sum("requests").alias("requests"))
    )
    return (
        filing_years.filter("totrevenue IS NOT NULL")
        .join(
            personnel.select("ein", "tax_prd_yr").distinct(),
            ["ein", "tax_prd_yr"],
            "left_anti",
        )
        .join(request_counts, ["ein", "tax_prd_yr"], "left")
        .join(organizations, "ein", "left_semi")
        .withColumn("requests", coalesce_zero("requests"))
    )
