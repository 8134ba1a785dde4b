"""Exports for downstream teams: the personnel report as CSV and filings partitioned by year."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from exemptlake.operators.ordering import add_global_row_number
from exemptlake.reports.personnel import EXPORT_ORDER, personnel_export
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL
from exemptlake.sources.exports import write_csv
from exemptlake.sources.folders import (
    HadoopPath,
    list_committed_versions,
    write_version,
)
from exemptlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_YEAR_COLUMN = "tax_prd_yr"


def export_personnel_csv(
    warehouse: Warehouse, path: str, single_file: bool = False
) -> DataFrame:
    """Write the personnel report as sorted CSV to the new directory ``path``.

    Returns the written rows with two extra leading columns, ``personnel_id`` and ``line_no``.
    ``single_file`` writes all rows in one task, so use it only for small reports.
    """
    report = personnel_export(*map(warehouse.read, (PERSONNEL, FILINGS, ORGANIZATIONS)))
    columns = report.drop("personnel_id").columns
    numbered = add_global_row_number(report, EXPORT_ORDER, "line_no")
    output = (
        numbered.repartition(1).sortWithinPartitions("line_no")
        if single_file
        else numbered
    )
    log.info("Wrote %d rows to %s", write_csv(output.select(*columns), path), path)
    return numbered.select("personnel_id", "line_no", *columns)


def publish_filings_by_year(
    filings: DataFrame, path: str, years: Collection[int] | None = None
) -> None:
    """Publish a release under ``path``, partitioned by year and optionally limited to ``years``.

    For readers, the release atomically replaces the years it contains. Other years are unchanged.
    """
    if years is not None:
        filings = filings.filter(col(_YEAR_COLUMN).isin(*years))
    # Rebalancing splits large years and merges small ones; sorting enables data skipping by EIN.
    clustered = filings.hint("rebalance", _YEAR_COLUMN).sortWithinPartitions(
        _YEAR_COLUMN, "ein"
    )
    write_version(
        clustered.write.partitionBy(_YEAR_COLUMN),
        HadoopPath(filings.sparkSession, path),
        "release",
    )


def read_published_filings(
    spark: SparkSession, path: str, years: Collection[int] | None = None
) -> DataFrame:
    """Read each year from the latest release that contains it, optionally limited to ``years``."""
    latest_by_year = {}
    for release in list_committed_versions(HadoopPath(spark, path)):
        for partition_dir in release.glob(f"{_YEAR_COLUMN}=*"):
            latest_by_year[partition_dir.name.partition("=")[2]] = partition_dir
    paths_by_release = defaultdict(list)
    for year, partition_dir in latest_by_year.items():
        if years is None or year in map(str, years):
            paths_by_release[partition_dir.parent.path].append(partition_dir.path)
    empty_df = (
        spark.createDataFrame([], FILINGS.ddl).withColumns(FILINGS.derived()).limit(0)
    )
    release_dfs = (
        spark.read.schema(empty_df.schema)
        .option("basePath", release)
        .parquet(*partition_paths)
        for release, partition_paths in paths_by_release.items()
    )
    return reduce(DataFrame.unionByName, release_dfs, empty_df)


def control_totals(filings: DataFrame) -> DataFrame:
    """Compute per-year control totals for reconciling a copy of the filings with its source."""
    per_organization = filings.groupBy(_YEAR_COLUMN, "ein").agg(
        count("*").alias("filings"),
        lit(1).alias("organizations"),
        F.sum("totrevenue").alias("total_revenue"),
        F.sum("surplus").alias("total_surplus"),
        F.sum(length("raw_json")).alias("json_chars"),
        count("margin_pct").alias("margins"),
        count_if(col("state").isNull()).alias("null_states"),
        count_if(col("state") == "").alias("empty_states"),
    )
    metrics = per_organization.drop(_YEAR_COLUMN, "ein").columns
    return per_organization.groupBy(_YEAR_COLUMN).agg(
        *(F.sum(name).alias(name) for name in metrics)
    )
