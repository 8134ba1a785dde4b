"""Executive pay compared with peers, financial performance and reported filing totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    percentile_approx,
    struct,
    when,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.finance import in_cohort, size_band
from exemptlake.functions.pay import BIG_CHANGE_PCT, total_comp
from exemptlake.functions.titles import classify_role
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import OrderedGroups, top_k_per_group
from exemptlake.reports.organizations import with_sector
from exemptlake.reports.personnel import (
    personnel_export,
    top_pay_by_filing,
    with_total_pay,
)
from exemptlake.session import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)
# The quantile sketch's rank error is at most 1 / accuracy of a group's row count.
_QUANTILE_ACCURACY = 5_000


def highest_paid_by_state(
    personnel: DataFrame, filings: DataFrame, organizations: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-paid personnel rows on cohort filings per state and year."""
    order_by = ["-total_comp", "personnel_id"]
    person_cols = ["person_name", "title", "total_comp"]
    personnel_pay = with_total_pay(personnel).select(
        "filing_id", "personnel_id", *person_cols
    )
    # Only a filing's top k can reach its state's top k, so prune first to avoid join skew.
    candidates = top_k_per_group(
        personnel_pay.filter("total_comp > 0"), ["filing_id"], order_by, k
    )
    org_states = organizations.filter("state <> ''").selectExpr(
        "ein", "state", "name AS org_name"
    )
    cohort = filings.filter(in_cohort()).selectExpr(
        "id AS filing_id", "ein", "tax_prd_yr"
    )
    joined = candidates.join(cohort.join(org_states, "ein"), "filing_id")
    return top_k_per_group(joined, ["state", "tax_prd_yr"], order_by, k).select(
        "state",
        "tax_prd_yr",
        "position",
        "personnel_id",
        "ein",
        "org_name",
        *person_cols,
    )


def peer_pay_rank(
    personnel: DataFrame, filings: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Rank each cohort filing's top pay among filings of the same year, sector and size band.

    Ties share a rank. Ranks and the exact median are both derived from cumulative counts over the
    distinct amounts, so no single task has to hold an entire peer group.
    """
    group_keys = ["tax_prd_yr", "ntee_letter", "size_band"]
    filing_pay = materialize(
        with_sector(filings.filter(in_cohort()), organizations)
        .join(top_pay_by_filing(personnel), "id")
        .withColumn("size_band", size_band("totrevenue"))
        .select(col("id").alias("filing_id"), "ein", *group_keys, "top_pay")
    )
    pay_counts = OrderedGroups.of(
        filing_pay.groupBy(*group_keys, "top_pay").count(), group_keys, ["-top_pay"]
    )
    ranks = pay_counts.running_total("count", "last_place").rows.selectExpr(
        *group_keys, "top_pay", "last_place - count + 1 AS pay_rank", "last_place"
    )
    group_sizes = filing_pay.groupBy(*group_keys).agg(count("*").alias("peers"))
    medians = (
        join_aggregated(ranks, group_sizes, group_keys, "inner")
        .filter("pay_rank <= peers div 2 + 1 AND last_place >= (peers + 1) div 2")
        .groupBy(*group_keys, "peers")
        .agg(avg("top_pay").alias("peer_median"))
    )
    ranked = join_aggregated(filing_pay, ranks, [*group_keys, "top_pay"], "inner")
    return join_aggregated(ranked, medians, group_keys, "inner").selectExpr(
        *filing_pay.columns,
        "peers",
        "pay_rank",
        "peer_median",
        "top_pay / peer_median AS pay_ratio",
    )


def raises_despite_losses(
    personnel: DataFrame, filings: DataFrame, organizations: DataFrame
) -> DataFrame:
    """Return cohort filings with large officer raises and a negative, declining margin."""
    largest_raise_first = struct(-col("comp_change_dollars"), "personnel_id")
    worsening_loss_filter = "margin_pct < 0 AND margin_pct < prior_yr_margin"
    return (
        personnel_export(personnel, filings, organizations, only=worsening_loss_filter)
        .filter(col("is_officer") & (col("comp_change_pct") > BIG_CHANGE_PCT))
        .groupBy("filing_id", "ein", "tax_prd_yr", "margin_pct", "prior_yr_margin")
        .agg(
            count("*").alias("big_raises"),
            F.sum("comp_change_dollars").alias("raise_dollars"),
            min_by("personnel_id", largest_raise_first).alias("top_personnel_id"),
        )
    )


def officer_pay_reconciliation(personnel: DataFrame, filings: DataFrame) -> DataFrame:
    """Reconcile each filing's reported officer pay with the sum over its listed officers.

    Pay from related organizations is excluded because it is not an expense of the filer. The
    totals agree if they differ by at most 10% of the reported amount.
    """
    officer_pay = when(
        col("is_officer"), coalesce_zero("compensation") + coalesce_zero("other_comp")
    )
    listed_totals = personnel.groupBy("filing_id").agg(
        count("*").alias("people"),
        count_if("is_officer").alias("officers"),
        coalesce_zero(F.sum(officer_pay)).alias("listed_pay"),
    )
    reported_totals = filings.selectExpr(
        "id AS filing_id", "ein", "compnsatncurrofcr AS reported_pay"
    )
    status = (
        when(col("reported_pay").isNull(), "unknown")
        .when(expr("abs(difference) <= abs(reported_pay) div 10"), "agrees")
        .when(col("difference") > 0, "listed_higher")
        .otherwise("listed_lower")
    )
    return (
        listed_totals.join(reported_totals, "filing_id")
        .select("filing_id", "ein", "people", "officers", "listed_pay", "reported_pay")
        .withColumn("difference", col("listed_pay") - col("reported_pay"))
        .withColumn("verdict", status)
    )


def pay_by_role(personnel: DataFrame, filings: DataFrame) -> DataFrame:
    """Summarize positive pay on cohort filings by year, size band and role.

    Rows are pre-aggregated by exact title, so each distinct title is classified once per group.
    """
    group_keys = ["tax_prd_yr", "size_band"]
    cohort = filings.filter(in_cohort()).select(
        col("id").alias("filing_id"),
        "tax_prd_yr",
        size_band("totrevenue").alias("size_band"),
    )
    return (
        personnel.select("filing_id", "title", total_comp().alias("pay"))
        .filter("pay > 0")
        .join(cohort, "filing_id")
        .groupBy(*group_keys, "title")
        .agg(
            *(
                expr(f"{agg_fn}(pay) AS {agg_fn}")
                for agg_fn in ("count", "sum", "min", "max")
            )
        )
        .groupBy(*group_keys, classify_role("title").alias("role"))
        .agg(
            F.sum("count").alias("people"),
            F.sum("sum").alias("total_pay"),
            (F.sum("sum") / F.sum("count")).alias("mean_pay"),
            F.min("min").alias("lowest_pay"),
            F.max("max").alias("highest_pay"),
        )
    )


def approx_pay_quantiles(
    personnel: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of positive total pay by year and role using bounded-size sketches."""
    role = (
        when(col("is_officer"), "officer")
        .when(col("is_key_employee"), "key_employee")
        .otherwise("other")
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    pay_quantiles = percentile_approx("total_comp", probabilities, _QUANTILE_ACCURACY)
    pay_by_percentile = map_from_arrays(lit(list(percentiles)), "pays")
    return (
        with_total_pay(personnel)
        .filter("total_comp > 0 AND tax_prd_yr IS NOT NULL")
        .groupBy("tax_prd_yr", role.alias("role"))
        .agg(count("*").alias("people"), pay_quantiles.alias("pays"))
        .select("*", explode(pay_by_percentile).alias("percentile", "pay"))
        .select("tax_prd_yr", "role", "percentile", "people", "pay")
    )
