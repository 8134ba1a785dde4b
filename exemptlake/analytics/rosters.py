"""Personnel roster analytics: turnover, succession, headcounts and titles.

Names and titles are compared after ``normalize_text``, so matching ignores case and spacing but
is sensitive to initials and suffixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
)

from exemptlake.functions.pay import total_comp
from exemptlake.functions.text import normalize_text
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import first_per_group
from exemptlake.reports.personnel import ROSTER_KEY

# HyperLogLog sketches with 2^14 buckets estimate distinct names with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def named_listings(personnel: DataFrame) -> DataFrame:
    """Filter to rows with an EIN, year and name, and add the normalized name as ``person``."""
    return personnel.filter(
        "ein IS NOT NULL AND tax_prd_yr IS NOT NULL AND trim(person_name) <> ''"
    ).withColumn("person", normalize_text("person_name"))


def roster_turnover(personnel: DataFrame) -> DataFrame:
    """Count the people who stayed, joined and departed between consecutive rosters.

    Avoids set comparisons by tracking the previous year each person was listed under the EIN.
    A person stayed if that year matches the year of the previous roster.
    """
    # Anyone who stayed is in the group with the latest last_listed year.
    recency_key = struct("last_listed", "count")
    year_window = Window.partitionBy("ein").orderBy("tax_prd_yr")
    return (
        named_listings(personnel)
        .groupBy("ein", "person")
        .agg(sort_array(collect_set("tax_prd_yr")).alias("years"))
        .select("ein", "years", posexplode("years").alias("index", "tax_prd_yr"))
        .groupBy(*ROSTER_KEY, get("years", col("index") - 1).alias("last_listed"))
        .count()
        .groupBy(*ROSTER_KEY)
        .agg(F.sum("count").alias("people"), F.max(recency_key).alias("recent"))
        .withColumns(
            {
                "prior_year": lag("tax_prd_yr").over(year_window),
                "prior_people": lag("people").over(year_window),
            }
        )
        .filter("prior_year IS NOT NULL")
        .withColumn(
            "stayed", expr("IF(recent.last_listed = prior_year, recent.count, 0)")
        )
        .selectExpr(
            *ROSTER_KEY,
            "prior_year",
            "people",
            "stayed",
            "people - stayed AS joined",
            "prior_people - stayed AS departed",
        )
    )


def top_earner_tenures(personnel: DataFrame) -> DataFrame:
    """Group each organization's consecutive years with the same top earner into tenures.

    Years with no paid personnel do not end a tenure.
    """
    paid_personnel = (
        named_listings(personnel).withColumn("total", total_comp()).filter("total > 0")
    )
    year_window = Window.partitionBy("ein").orderBy("tax_prd_yr")
    is_new_tenure = ~col("before").eqNullSafe(col("person"))
    return (
        first_per_group(paid_personnel, ROSTER_KEY, ["-total", "person"])
        .withColumn("before", lag("person").over(year_window))
        .withColumn("tenure_no", count_if(is_new_tenure).over(year_window).cast("int"))
        .groupBy("ein", "tenure_no", "person")
        .agg(
            min_by("before", "tax_prd_yr").alias("predecessor"),
            F.min("tax_prd_yr").alias("first_year"),
            F.max("tax_prd_yr").alias("last_year"),
            count("*").cast("int").alias("years"),
            min_by("total", "tax_prd_yr").alias("first_total"),
            max_by("total", "tax_prd_yr").alias("last_total"),
        )
    )


def approx_distinct_people(personnel: DataFrame, organizations: DataFrame) -> DataFrame:
    """Estimate distinct name counts per state and year, per state, per year and overall.

    Builds one HyperLogLog sketch per state and year. Subtotal and total rows merge these sketches
    instead of rescanning the names, and have null in the rolled-up dimensions.
    """
    org_states = organizations.filter("state <> ''").select("ein", "state")
    group_cols = ["state", "tax_prd_yr"]
    sketches = (
        named_listings(personnel)
        .join(org_states, "ein")
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("person", _HLL_LG_CONFIG_K).alias("names"),
        )
    )
    agg_exprs = (
        F.sum("rows").alias("listings"),
        hll_sketch_estimate(hll_union_agg("names")).alias("people"),
    )
    # Unlike a cube, a global aggregate returns a total row even when the input is empty.
    grand_total = sketches.agg(*agg_exprs).fillna(0)
    grouped = sketches.groupingSets(
        [group_cols, group_cols[:1], group_cols[1:]], *group_cols
    )
    return grouped.agg(*agg_exprs).unionByName(grand_total, allowMissingColumns=True)


def frequent_titles(personnel: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return titles that account for at least ``min_percent`` of a year's rows with a title.

    ``estimate`` is an exact count, since aggregating before the shuffle makes it cheap to compute.
    """
    raw_counts = (
        personnel.filter("tax_prd_yr IS NOT NULL AND trim(title) <> ''")
        .groupBy("tax_prd_yr", "title")
        .count()
    )
    title_counts = raw_counts.groupBy(
        "tax_prd_yr", normalize_text("title").alias("title")
    ).agg(F.sum("count").alias("estimate"))
    year_totals = raw_counts.groupBy("tax_prd_yr").agg(
        F.sum("count").alias("year_rows")
    )
    return join_aggregated(title_counts, year_totals, ["tax_prd_yr"], "inner").filter(
        col("estimate") * 100 >= col("year_rows") * min_percent
    )
