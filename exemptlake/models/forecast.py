"""Forecast next year's revenue from historical growth across all organizations."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    lead,
    lit,
    log,
    percentile,
    rint,
    when,
)

from exemptlake.reports.filings import yearly_filings
from exemptlake.session import materialize

# Bucket boundaries for an organization's latest year-over-year log growth.
_MOMENTUM_BOUNDS = (-1.0, -0.3, -0.05, 0.04, 0.13, 0.35, 1.0)


def forecast_revenue(
    filings: DataFrame, base_year: int, coverage: float = 0.8, prior_weight: int = 20
) -> DataFrame:
    """Forecast the next year's revenue for every EIN with positive revenue in ``base_year``.

    Growth is noisy and partly mean-reverting, so rows are bucketed by their latest growth. A
    bucket's median next-year growth gives the ``forecast``, and its outer quantiles give ``low``
    and ``high``. Each is shrunk toward the overall estimate, which counts as ``prior_weight``
    observations. Only ``actual`` uses data from after ``base_year``.
    """
    year_window = Window.partitionBy("ein").orderBy("tax_prd_yr")

    def get_revenue_at_offset(years: int) -> Column:
        is_target_year = (
            lead("tax_prd_yr", years).over(year_window) == col("tax_prd_yr") + years
        )
        return when(is_target_year, lead("totrevenue", years).over(year_window))

    momentum = expr(" + ".join(f"int(growth > {bound}D)" for bound in _MOMENTUM_BOUNDS))
    yearly_df = materialize(
        yearly_filings(filings)
        .filter("totrevenue > 0")
        .select(
            "ein",
            "tax_prd_yr",
            col("totrevenue").alias("last_revenue"),
            get_revenue_at_offset(1).alias("actual"),
            log(col("totrevenue") / get_revenue_at_offset(-1)).alias("growth"),
        )
        .withColumn("momentum", coalesce(momentum + 1, lit(0)))
    )

    # Rounding to three decimals keeps cardinality low enough for exact percentiles at any scale.
    next_growth = rint(log(col("actual") / col("last_revenue")) * 1000) / 1000
    levels = {"forecast": 0.5, "low": (1 - coverage) / 2, "high": (1 + coverage) / 2}
    quantiles = percentile(next_growth, list(levels.values()))
    bucket_stats = (
        yearly_df.filter(col("actual").isNotNull() & (col("tax_prd_yr") < base_year))
        .rollup("momentum")
        .agg(quantiles.alias("growths"), count("*").alias("n"))
        .collect()
    )
    prior = next(
        (row.growths for row in bucket_stats if row.momentum is None),
        [0.0] * len(levels),
    )
    smoothed_growth = {
        row.momentum: np.average(
            [row.growths, prior], 0, [row.n, prior_weight]
        ).tolist()
        for row in bucket_stats
    }
    growth_lookup = lit(
        [
            smoothed_growth.get(bucket, prior)
            for bucket in range(len(_MOMENTUM_BOUNDS) + 2)
        ]
    )
    return yearly_df.filter(col("tax_prd_yr") == base_year).select(
        "ein",
        "last_revenue",
        "actual",
        *(
            (col("last_revenue") * exp(growth_lookup[col("momentum")][index])).alias(
                name
            )
            for index, name in enumerate(levels)
        ),
    )
