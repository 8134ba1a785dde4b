"""Outlier detection for filings using robust z-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lag, lit, log, log1p, sign

from exemptlake.functions.finance import size_band
from exemptlake.operators.joins import join_aggregated
from exemptlake.reports.organizations import with_sector
from exemptlake.reports.personnel import top_pay_by_filing
from exemptlake.session import materialize

# Spread is measured between the 5th and 95th percentiles, since these metrics have heavy tails
# that quartiles would miss. In a normal distribution, they are this many standard deviations apart.
_PERCENTILE_RANGE_IN_STDDEVS = 3.29
_PERCENTILE_ACCURACY = 1_000
# Prevents extreme z-scores in groups with near-zero variance.
_MIN_STDDEV = 0.01


def _log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return log(numerator) - log(denominator)


def _signed_log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Approximate ``_log_ratio``, giving extreme values, not nulls, for non-positive amounts."""
    return log1p(F.abs(numerator)) * sign(numerator) - log1p(F.abs(denominator)) * sign(
        denominator
    )


def _build_metrics() -> dict[str, Column]:
    """Build metrics for each filing and its change from the previous one. Null where undefined."""
    history_window = Window.partitionBy("ein").orderBy("tax_prd_yr", "tax_prd")
    margin = _signed_log_ratio("totrevenue", "totfuncexpns")
    return {
        "margin": margin,
        "officer_pay_share": _log_ratio("compnsatncurrofcr", "totfuncexpns"),
        "assets_to_revenue": _log_ratio("totassetsend", "totrevenue"),
        "top_pay": log("top_pay"),
        "revenue_change": _signed_log_ratio(
            "totrevenue", lag("totrevenue").over(history_window)
        ),
        "margin_change": margin - lag(margin).over(history_window),
        "top_pay_change": _log_ratio("top_pay", lag("top_pay").over(history_window)),
    }


def _robust_stats(measure: str) -> Column:
    """Aggregate the non-null count, median and robust standard deviation of ``measure``."""
    quantiles = (
        f"percentile_approx({measure}, array(0.05, 0.5, 0.95), {_PERCENTILE_ACCURACY})"
    )
    stddev = f"greatest(({quantiles}[2] - {quantiles}[0]) / {_PERCENTILE_RANGE_IN_STDDEVS}, {_MIN_STDDEV})"
    stats = f"struct(count({measure}) rows, coalesce({quantiles}[1], 0) median, {stddev} spread)"
    return expr(stats).alias(f"{measure}_norm")


def score_filing_outliers(
    filings: DataFrame,
    personnel: DataFrame,
    organizations: DataFrame,
    z_score_threshold: float = 6.0,
    prior_weight: int = 30,
) -> DataFrame:
    """Score every filing of a stored organization against its peers and its own history.

    Peers are filings with the same year, sector and size band. Each metric's z-score uses the peer
    median and an outlier-robust standard deviation. Both are shrunk toward the statistics of all
    filings, which count as ``prior_weight`` peers.
    ``score`` is the root mean square of the z-scores, about 1 for a typical filing. ``reasons``
    lists the metrics whose absolute z-score reaches ``z_score_threshold``, largest first. A high
    score flags a filing for review but does not prove a problem.
    """
    peer_keys = ["tax_prd_yr", "ntee_letter", "size_band"]
    metrics = _build_metrics()
    metrics_df = materialize(
        with_sector(
            filings.join(top_pay_by_filing(personnel), "id", "left"), organizations
        )
        .withColumn(
            "size_band", size_band(greatest("totrevenue", "totfuncexpns", lit(0)))
        )
        .select(
            col("id").alias("filing_id"),
            "ein",
            *peer_keys,
            *(value.alias(name) for name, value in metrics.items()),
        )
    )
    peer_stats_df = metrics_df.groupBy(*peer_keys).agg(*map(_robust_stats, metrics))
    global_stats = metrics_df.agg(*map(_robust_stats, metrics)).first()

    def build_z_score_sql(name: str) -> str:
        stats = f"{name}_norm"
        prior = global_stats[f"{name}_norm"]
        weight = f"({stats}.rows / greatest({stats}.rows + {prior_weight}, 1))"
        median = f"{prior.median}D + coalesce({weight} * ({stats}.median - {prior.median}D), 0)"
        stddev = f"{prior.spread}D * coalesce(pow({stats}.spread / {prior.spread}D, {weight}), 1)"
        return f"struct(({name} - ({median})) / ({stddev}) AS z, '{name}' AS measure)"

    z_scores_sql = f"""
        array_sort(filter(array({", ".join(map(build_z_score_sql, metrics))}), d -> d.z IS NOT NULL),
                   (a, b) -> int(sign(abs(b.z) - abs(a.z))))"""
    return (
        join_aggregated(metrics_df, peer_stats_df, peer_keys)
        .withColumn("deviations", expr(z_scores_sql))
        .selectExpr(
            "filing_id",
            "ein",
            *peer_keys,
            "size(deviations) AS measures",
            """sqrt(aggregate(deviations, 0D, (sum, d) -> sum + d.z * d.z)
                    / greatest(size(deviations), 1)) AS score""",
            f"""concat_ws(', ', transform(
                    filter(deviations, d -> abs(d.z) >= {z_score_threshold}),
                    d -> concat(IF(d.z > 0, 'high ', 'low '), d.measure))) AS reasons""",
        )
    )
