"""Financial trends per organization and aggregate metrics per sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    percentile,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.finance import is_plausible
from exemptlake.functions.sectors import ntee_letter
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import add_global_row_number, top_k_per_group
from exemptlake.reports.filings import latest_plausible_filings, yearly_filings
from exemptlake.reports.organizations import with_sector
from exemptlake.session import materialize

# Program fees, contributions and investment income, then five sources only the backfill provides.
REVENUE_SOURCES = (
    "prgmservrev",
    "grscontribs",
    "investinc",
    "royaltsinc",
    "netrntlinc",
    "netincfndrsng",
    "netincgaming",
    "miscrevtot",
)


def _ein_year_window() -> WindowSpec:
    return Window.partitionBy("ein").orderBy("tax_prd_yr")


def revenue_growth(filings: DataFrame) -> DataFrame:
    """Compute compound growth and drawdown per EIN with at least two years of positive revenue.

    A ``yearly_factor`` of 1.05 means 5% annual growth. ``lowest_peak_share`` is the minimum ratio
    of revenue to its running maximum, or 1 if revenue never declined.
    """
    peak_share = col("totrevenue") / F.max("totrevenue").over(_ein_year_window())
    agg_exprs = [
        count("*").cast("int").alias("years"),
        F.min("tax_prd_yr").alias("first_year"),
        F.max("tax_prd_yr").alias("last_year"),
        min_by("totrevenue", "tax_prd_yr").alias("first_revenue"),
        max_by("totrevenue", "tax_prd_yr").alias("last_revenue"),
    ]
    return (
        yearly_filings(filings)
        .filter("totrevenue > 0")
        .withColumn("peak_share", peak_share)
        .groupBy("ein")
        .agg(*agg_exprs, F.min("peak_share").alias("lowest_peak_share"))
        .filter("years >= 2")
        .selectExpr(
            "* EXCEPT (lowest_peak_share)",
            "power(last_revenue / first_revenue, 1 / (last_year - first_year)) AS yearly_factor",
            "lowest_peak_share",
        )
    )


def deficit_streaks(filings: DataFrame, min_years: int = 2) -> DataFrame:
    """Find streaks of consecutive calendar years in which an EIN's expenses exceeded its revenue.

    A missing year or a null amount ends a streak. ``ongoing`` is true if the streak includes the
    EIN's latest filing.
    """
    # Gaps and islands: year minus row number is constant across consecutive years.
    streak_id = col("tax_prd_yr") - row_number().over(_ein_year_window())
    return (
        yearly_filings(filings)
        .withColumn("is_latest", lead("tax_prd_yr").over(_ein_year_window()).isNull())
        .filter("totfuncexpns > totrevenue")
        .withColumn("streak", streak_id)
        .groupBy("ein", "streak")
        .agg(
            F.min("tax_prd_yr").alias("first_year"),
            F.max("tax_prd_yr").alias("last_year"),
            count("*").cast("int").alias("years"),
            (-F.sum("surplus")).alias("total_deficit"),
            bool_or("is_latest").alias("ongoing"),
        )
        .filter(col("years") >= min_years)
        .drop("streak")
    )


def filing_gaps(filings: DataFrame) -> DataFrame:
    """Return one row per missing year between an EIN's first and last filing."""
    missing = sequence(col("year_before") + 1, col("year_after") - 1).cast(
        "array<smallint>"
    )
    return (
        filings.select(
            "ein",
            col("tax_prd_yr").alias("year_before"),
            lead("tax_prd_yr").over(_ein_year_window()).alias("year_after"),
        )
        .filter("year_after > year_before + 1")
        .select(
            "ein", explode(missing).alias("missing_year"), "year_before", "year_after"
        )
    )


def sector_benchmarks(filings: DataFrame, organizations: DataFrame) -> DataFrame:
    """Compute revenue, deficits and exact margin quartiles of plausible filings by sector and year.

    Spark's exact percentile keeps one counter per distinct value. Plausible margins have at most
    20,001 distinct values, so the aggregation buffer stays small regardless of group size.
    """
    quartiles = {"margin_p25": 0.25, "margin_p50": 0.5, "margin_p75": 0.75}
    # Convert to integer basis points so that quartile interpolation is exact in double precision.
    margin_bps = percentile(
        (col("margin_pct") * 100).cast("int"), list(quartiles.values())
    )
    return (
        with_sector(filings.filter(is_plausible()), organizations)
        .groupBy("ntee_letter", "tax_prd_yr")
        .agg(
            count("*").alias("filings"),
            F.sum("totrevenue").alias("total_revenue"),
            count_if(col("surplus") < 0).alias("deficits"),
            *(
                (margin_bps[index].cast("decimal(9,2)") / 100)
                .cast("decimal(9,4)")
                .alias(name)
                for index, name in enumerate(quartiles)
            ),
        )
    )


def market_concentration(filings: DataFrame, organizations: DataFrame) -> DataFrame:
    """Measure revenue concentration by state, sector and year.

    ``top4_share`` is the revenue share of the four largest organizations. ``hhi`` is the
    Herfindahl-Hirschman index, the sum of all squared shares.
    """
    market_keys = ["state", "ntee_letter", "tax_prd_yr"]
    org_markets = organizations.filter("state <> '' AND ntee_code <> ''").select(
        "ein", "state", ntee_letter("ntee_code").alias("ntee_letter")
    )
    org_revenues = (
        yearly_filings(filings)
        .filter("totrevenue > 0")
        .select("ein", "tax_prd_yr", "totrevenue")
        .join(org_markets, "ein")
    )
    totals = org_revenues.groupBy(*market_keys).agg(
        count("*").alias("organizations"),
        F.sum("totrevenue").alias("total_revenue"),
        F.sum(F.pow("totrevenue", 2)).alias("squares"),
    )
    leaders = (
        top_k_per_group(org_revenues, market_keys, ["-totrevenue", "ein"], 4)
        .groupBy(*market_keys)
        .agg(
            min_by("ein", "position").alias("leader_ein"),
            F.sum("totrevenue").alias("top4"),
        )
    )
    return totals.join(leaders, market_keys).selectExpr(
        "* EXCEPT (squares, top4)",
        "top4 / total_revenue AS top4_share",
        "squares / power(total_revenue, 2) AS hhi",
    )


def revenue_mix(backfilled_filings: DataFrame, organizations: DataFrame) -> DataFrame:
    """Compute the amount and share of each of the ``REVENUE_SOURCES`` by sector and year."""
    source_aggs = [
        struct(
            lit(source).alias("source"),
            count_if(col(source) != 0).alias("reporting"),
            coalesce_zero(F.sum(source)).alias("amount"),
        )
        for source in REVENUE_SOURCES
    ]
    return (
        with_sector(backfilled_filings.filter("totrevenue > 0"), organizations)
        .groupBy("ntee_letter", "tax_prd_yr")
        .agg(array(*source_aggs).alias("sources"), F.sum("totrevenue").alias("revenue"))
        .select("ntee_letter", "tax_prd_yr", inline("sources"), "revenue")
        .selectExpr("* EXCEPT (revenue)", "amount / revenue AS share")
    )


def nearest_peers(
    filings: DataFrame, organizations: DataFrame, k: int = 5
) -> DataFrame:
    """Find each large organization's ``k`` nearest peers by revenue within its state and sector.

    Organizations are bucketed by state, sector and exact revenue, and the buckets are numbered in
    sort order. Peers must be within ``k`` buckets and among the ``k + 1`` lowest EINs of their
    bucket. This bounds the work per organization regardless of market size or revenue ties.
    """
    bucket_keys = ["state", "ntee_letter", "totrevenue"]
    org_revenues = materialize(
        latest_plausible_filings(filings, organizations)
        .filter("state <> '' AND ntee_code <> ''")
        .withColumn("ntee_letter", ntee_letter("ntee_code"))
        .select("ein", *bucket_keys, "margin_pct")
    )
    lowest_eins = (
        top_k_per_group(org_revenues, bucket_keys, ["ein"], k + 1)
        .groupBy(*bucket_keys)
        .agg(collect_list(struct("ein", "margin_pct")).alias("holders"))
    )
    buckets = add_global_row_number(lowest_eins, bucket_keys, "place")
    candidates = buckets.selectExpr(
        "state",
        "ntee_letter",
        "totrevenue AS peer_revenue",
        "holders",
        f"explode(sequence(place - {k}, place + {k})) AS place",
    )
    peer_struct = expr("""
        struct(abs(peer_revenue - totrevenue) AS revenue_gap, ein AS peer_ein, peer_revenue,
               margin_pct AS peer_margin_pct)""")
    nearest_by_bucket = (
        buckets.drop("holders")
        .join(candidates, ["state", "ntee_letter", "place"])
        .select("*", inline("holders"))
        .groupBy(*bucket_keys, "place")
        .agg(F.slice(sort_array(collect_list(peer_struct)), 1, k + 1).alias("closest"))
    )
    peers_excluding_self = expr(
        f"slice(filter(closest, peer -> peer.peer_ein <> ein), 1, {k})"
    )
    return (
        join_aggregated(org_revenues, nearest_by_bucket, bucket_keys, "inner")
        .select("ein", posexplode(peers_excluding_self).alias("index", "peer"))
        .selectExpr(
            "ein",
            "index + 1 AS position",
            "peer.peer_ein",
            "peer.revenue_gap",
            "peer.peer_revenue",
            "peer.peer_margin_pct",
        )
    )
