"""Cluster organizations by funding source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from exemptlake.operators.kmeans import k_means
from exemptlake.reports.filings import latest_per_ein
from exemptlake.session import materialize

FUNDING_SHARE_COLUMNS = {
    "fee_share": "prgmservrev",
    "gift_share": "grscontribs",
    "investment_share": "investinc",
}


def cluster_funding_segments(
    filings: DataFrame, num_segments: int = 4, max_iterations: int = 100
) -> DataFrame:
    """Return each EIN's funding shares and k-means ``segment``, from its latest filing with revenue.

    Shares are clipped to [0, 1]. Segment 1 has the highest fee share.
    """
    share_exprs = [
        f"least(greatest(coalesce({amount_col}, 0) / totrevenue, 0), 1) AS {share_col}"
        for share_col, amount_col in FUNDING_SHARE_COLUMNS.items()
    ]
    features_df = materialize(
        latest_per_ein(filings.filter("totrevenue > 0")).selectExpr("ein", *share_exprs)
    )
    return features_df.withColumn(
        "segment",
        k_means(features_df, list(FUNDING_SHARE_COLUMNS), num_segments, max_iterations),
    )
