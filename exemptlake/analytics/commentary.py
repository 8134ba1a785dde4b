"""Backlog and warning flag reports for the written analyses of filings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.reports.filings import latest_plausible_filings


def analysis_backlog(
    filings: DataFrame, organizations: DataFrame, analyses: DataFrame
) -> DataFrame:
    """Return the latest plausible filings whose analysis is ``missing`` or ``stale``.

    An analysis is stale if it predates the filing's ingestion.
    """
    analyses_by_filing = analyses.groupBy("filing_id").agg(
        lit(True).alias("is_analyzed"), F.max("analyzed_at").alias("analyzed_at")
    )
    analyses_by_ein = analyses.groupBy("ein").agg(
        F.max("tax_prd_yr").alias("last_analyzed_year")
    )
    reason = when(col("is_analyzed").isNull(), "missing").when(
        col("analyzed_at") < col("ingested_at"), "stale"
    )
    return (
        latest_plausible_filings(filings, organizations)
        .join(analyses_by_ein, "ein", "left")
        .join(analyses_by_filing, "filing_id", "left")
        .withColumn("reason", reason)
        .filter("reason IS NOT NULL")
        .select(
            "ein",
            "filing_id",
            "tax_prd_yr",
            "totrevenue",
            "reason",
            "last_analyzed_year",
        )
    )


def analysis_flag_summary(analyses: DataFrame, filings: DataFrame) -> DataFrame:
    """Aggregate analysis counts and filing financials by warning flag and year.

    Flags are the string elements of an analysis's JSON array, lowercased and trimmed.
    """
    flags = expr("""
        array_distinct(transform(
            filter(elements, element -> schema_of_variant(element) = 'STRING'),
            element -> lower(trim(CAST(element AS string)))))""")
    return (
        with_parsed_json(analyses, "elements", "flags", as_type="array<variant>")
        .select(col("filing_id").alias("id"), explode(flags).alias("flag"))
        .filter("flag <> ''")
        .join(filings, "id")
        .groupBy("flag", "tax_prd_yr")
        .agg(
            count("*").alias("analyses"),
            count_distinct("ein").alias("organizations"),
            count_if(col("totfuncexpns") > col("totrevenue")).alias("in_deficit"),
            F.sum("totrevenue").alias("total_revenue"),
        )
    )
