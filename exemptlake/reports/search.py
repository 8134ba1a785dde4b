"""Organization search: results, filter facets, and batch evaluation of saved searches."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping,
    like,
    lit,
    nullif,
    posexplode,
    rank,
    row_number,
    sort_array,
    when,
)

from exemptlake.functions.finance import (
    LARGE_REVENUE_THRESHOLD,
    in_cohort,
    meets_min_officer_pay,
)
from exemptlake.functions.sectors import ntee_letter
from exemptlake.functions.text import fold_case, contains_pattern
from exemptlake.operators.ordering import sort_columns, top_k_per_group
from exemptlake.reports.organizations import IDENTITY_COLUMNS, select_identity_columns

RESULT_LIMIT = 2_000
REVENUE_STEPS = 40
# Fallback revenue range for an empty cohort.
DEFAULT_REVENUE_RANGE = (10_000_000, 1_000_000_000)

_REVENUE_DESC_ORDER = ("-totrevenue", "ein", "tax_prd")
_METRIC_COLUMNS = ("totrevenue", "margin_pct", "noemployees", "total_officer_comp")
_RESULT_COLUMNS = (*IDENTITY_COLUMNS, "latest_year", *_METRIC_COLUMNS)
_FACET_COLUMNS = ("org_state", "ntee_letter", "latest_year")


@dataclass(frozen=True)
class SearchFilters:
    """Filters for a single search. None, '' and a ``rev_max`` of 0 disable a filter.

    ``rev_min`` determines each organization's latest qualifying year. The other filters apply to
    that year's filings, so ``year`` matches only the latest qualifying year.
    """

    state: str | None = None
    ntee: str | None = None
    year: int | None = None
    text: str | None = None
    rev_min: float = LARGE_REVENUE_THRESHOLD
    rev_max: float | None = None


NO_FILTERS = SearchFilters()


def _to_search_hits(filings: DataFrame, organizations: DataFrame) -> DataFrame:
    renames = {"tax_prd_yr": "latest_year", "compnsatncurrofcr": "total_officer_comp"}
    return (
        filings.drop("org_name", "state")
        .withColumnsRenamed(renames)
        .join(select_identity_columns(organizations), "ein")
        .withColumn("ntee_letter", ntee_letter("ntee_code"))
    )


def search_hits(
    organizations: DataFrame, filings: DataFrame, filters: SearchFilters = NO_FILTERS
) -> DataFrame:
    """Return the matching cohort filings from each organization's latest qualifying year.

    Multiple filings in that year are all kept.
    """
    recency = rank().over(Window.partitionBy("ein").orderBy(desc("tax_prd_yr")))
    qualifying = filings.filter(in_cohort(filters.rev_min)).withColumn(
        "recency", recency
    )
    hits = _to_search_hits(qualifying.filter("recency = 1"), organizations)
    for facet, value in zip(
        _FACET_COLUMNS, (filters.state, filters.ntee, filters.year), strict=True
    ):
        if value not in (None, ""):
            hits = hits.filter(col(facet) == value)
    if filters.rev_max:
        hits = hits.filter(col("totrevenue") <= filters.rev_max)
    if filters.text:
        hits = hits.filter(
            like(fold_case("org_name"), contains_pattern(lit(filters.text)))
        )
    return hits


def search_organizations(
    organizations: DataFrame,
    filings: DataFrame,
    filters: SearchFilters = NO_FILTERS,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Return the top ``limit`` hits by revenue, with a 1-based ``position``."""
    order = sort_columns(_REVENUE_DESC_ORDER)
    top_hits = search_hits(organizations, filings, filters).orderBy(*order).limit(limit)
    return top_hits.select(
        row_number().over(Window.orderBy(*order)).alias("position"), *_RESULT_COLUMNS
    )


def saved_search_results(
    searches: DataFrame,
    organizations: DataFrame,
    filings: DataFrame,
    limit: int = RESULT_LIMIT,
) -> DataFrame:
    """Evaluate all saved searches in a single pass over the filings.

    A filing is in its organization's latest qualifying year exactly when its revenue meets
    ``rev_min`` and no later year's does. To match filings to searches with an equi-join, each
    filing is exploded into eight join keys: state, sector and year, each a value or a wildcard.
    """
    later_years_window = (
        Window.partitionBy("ein")
        .orderBy(desc("tax_prd_yr"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        filings.filter(meets_min_officer_pay())
        .withColumn("later_revenue", F.max("totrevenue").over(later_years_window))
        .filter("later_revenue IS NULL OR later_revenue < totrevenue")
    )
    facet_options = [
        (f"nullif(string({facet}), '')", "string(NULL)") for facet in _FACET_COLUMNS
    ]
    join_keys = [f"array({', '.join(facets)})" for facets in product(*facet_options)]
    keyed_candidates = (
        _to_search_hits(candidates, organizations)
        .withColumn("searchable_name", fold_case("org_name"))
        .withColumn(
            "facets", expr(f"explode(array_distinct(array({', '.join(join_keys)})))")
        )
    )
    search_criteria = searches.select(
        "search_id",
        expr("array(nullif(state, ''), nullif(ntee, ''), string(tax_year)) AS facets"),
        coalesce("rev_min", lit(LARGE_REVENUE_THRESHOLD)).alias("rev_min"),
        nullif("rev_max", lit(0)).alias("rev_max"),
        when(col("search_text") != "", contains_pattern("search_text")).alias(
            "pattern"
        ),
    )
    hits = keyed_candidates.join(search_criteria, "facets").filter("""
        totrevenue >= rev_min
        AND (later_revenue IS NULL OR later_revenue < rev_min)
        AND (rev_max IS NULL OR totrevenue <= rev_max)
        AND (pattern IS NULL OR searchable_name LIKE pattern)""")
    return top_k_per_group(hits, ["search_id"], _REVENUE_DESC_ORDER, limit).select(
        "search_id", "position", *_RESULT_COLUMNS
    )


def search_facets(
    organizations: DataFrame, filings: DataFrame, personnel: DataFrame
) -> DataFrame:
    """Return one row of filter options: states, sector letters, years and the revenue range.

    States and years come only from filings with personnel loaded; sector letters and the revenue
    range cover the whole cohort.
    """
    personnel_flags = personnel.select(
        col("filing_id").alias("id"), lit(True).alias("staffed")
    )

    def collect_if_has_personnel(name: str) -> Column:
        return collect_set(when(col("staffed"), col(name)))

    return (
        filings.filter(in_cohort())
        .select("id", "ein", "tax_prd_yr", "totrevenue")
        .join(personnel_flags.distinct(), "id", "left")
        .join(select_identity_columns(organizations), "ein", "left")
        .agg(
            sort_array(collect_if_has_personnel("org_state")).alias("states"),
            sort_array(collect_set(ntee_letter("ntee_code"))).alias("ntees"),
            sort_array(collect_if_has_personnel("tax_prd_yr"), asc=False).alias(
                "years"
            ),
            F.min("totrevenue").alias("rev_min"),
            F.max("totrevenue").alias("rev_max"),
        )
    )


def facet_counts(organizations: DataFrame, filings: DataFrame) -> DataFrame:
    """Aggregate hits for every combination of the state, sector and year filters.

    Each organization has one value per facet, so distinct counts are additive. The cube can
    therefore run on pre-aggregated rows instead of expanding every hit eight times.
    """
    base_counts = (
        search_hits(organizations, filings)
        .groupBy(*_FACET_COLUMNS)
        .agg(
            count("*").alias("hits"),
            count_distinct("ein").alias("organizations"),
            F.sum("totrevenue").alias("total_revenue"),
        )
    )
    grouping_flags = dict(
        zip(("by_state", "by_letter", "by_year"), _FACET_COLUMNS, strict=True)
    )
    metrics = ("hits", "organizations", "total_revenue")
    return (
        base_counts.cube(*_FACET_COLUMNS)
        .agg(
            *(
                (grouping(facet) == 0).alias(flag)
                for flag, facet in grouping_flags.items()
            ),
            *(F.sum(name).alias(name) for name in metrics),
        )
        .select(*grouping_flags, *_FACET_COLUMNS, *metrics)
        .withColumnRenamed("org_state", "state")
    )


def revenue_stops(filings: DataFrame, steps: int = REVENUE_STEPS) -> DataFrame:
    """Count the cohort's filings and organizations at or above log-spaced revenue thresholds."""
    cohort = filings.filter(in_cohort())
    bounds = cohort.agg(F.min("totrevenue"), F.max("totrevenue")).first()
    log_min, log_max = map(
        math.log, DEFAULT_REVENUE_RANGE if bounds[0] is None else bounds
    )
    thresholds = [
        int(math.exp(log_min + i / steps * (log_max - log_min)) + 0.5)
        for i in range(steps + 1)
    ]

    # Bucket by the highest threshold met, then add each bucket's counts to all lower thresholds.
    thresholds_met = expr(
        " + ".join(f"int(totrevenue >= {threshold})" for threshold in thresholds)
    )
    revenue_window = Window.partitionBy("ein").orderBy(desc("totrevenue"))
    counts = (
        cohort.withColumn("is_best", row_number().over(revenue_window) == 1)
        .groupBy(thresholds_met.alias("reached"))
        .agg(count("*").alias("filings"), count_if("is_best").alias("organizations"))
        .select(
            "*", posexplode(array_repeat(lit(0), "reached")).alias("stop_no", "unused")
        )
        .groupBy("stop_no")
        .agg(
            F.sum("filings").alias("filings"),
            F.sum("organizations").alias("organizations"),
        )
    )
    stops = filings.sparkSession.tvf.posexplode(lit(thresholds).cast("array<bigint>"))
    return stops.toDF("stop_no", "threshold").join(counts, "stop_no", "left").fillna(0)
