"""Tests for physical query plans and query behaviour on empty tables."""

import pytest

from exemptlake import Warehouse
from exemptlake.operators.joins import prefilter_by_batch_keys
from exemptlake.plans import reports
from exemptlake.plans.catalog import QUERIES
from exemptlake.reports.filings import revenue_trend
from exemptlake.reports.search import SearchFilters, search_organizations
from exemptlake.schema import (
    FILINGS,
    ORG_DOCUMENTS,
    ORGANIZATIONS,
    RETURN_ARCHIVES,
    Table,
)
from exemptlake.sources.archives import (
    ArchiveScope,
    read_archive_folder,
    extract_archives,
)
from tests.builders import build_zip_bytes
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


def test_search_pushes_down_filters_and_prunes_columns(spark, awkward_dir, setting):
    setting("spark.sql.maxMetadataStringLength", "2000")
    tables = map(Warehouse(spark, awkward_dir).read, (ORGANIZATIONS, FILINGS))
    plan = get_physical_plan(search_organizations(*tables, SearchFilters(state="IL")))
    assert (
        "GreaterThanOrEqual(totrevenue,10000000)" in plan
        and "EqualTo(state,IL)" in plan
    )
    assert "TakeOrderedAndProject" in plan and "raw_json" not in plan


def test_top_paid_applies_group_limit_before_shuffle(spark, awkward_dir):
    assert "row_number(), 20, Partial" in get_physical_plan(
        reports.top_paid(spark, awkward_dir)
    )


@pytest.mark.parametrize(
    "query", ["filing_history", "revenue_growth", "deficit_streaks", "filing_gaps"]
)
def test_history_queries_shuffle_once(spark, awkward_dir, query):
    assert get_physical_plan(QUERIES[query](spark, awkward_dir)).count("Exchange") == 1


def get_scan_metric(df, metric):
    """Execute the DataFrame and return the named metric from its first scan node."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(metric).value()


def test_revenue_trend_uses_filter_pushdown_and_partition_pruning(
    spark, awkward_dir, setting
):
    setting("spark.sql.maxMetadataStringLength", "2000")
    warehouse = Warehouse(spark, awkward_dir).branch()

    def get_trend_plan():
        return get_physical_plan(
            revenue_trend(*map(warehouse.read, (FILINGS, ORGANIZATIONS)), 2026)
        )

    assert "GreaterThanOrEqual(tax_prd,2021)" in get_trend_plan()
    warehouse.replace(FILINGS, warehouse.read(FILINGS))
    assert (
        ">= 2021"
        in get_trend_plan().partition("PartitionFilters: [")[2].partition("]")[0]
    )


def test_prefilter_by_batch_keys_reduces_rows_scanned(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", "false")
    warehouse = Warehouse(spark, tmp_path)
    history = Table("history", {"ein": "string"}, ("ein",))
    warehouse.append(
        history, spark.range(0, 10**6, 1, 2).selectExpr("id % 50000 AS ein")
    )
    filtered_df = prefilter_by_batch_keys(
        warehouse.read(history), spark.sql("SELECT '123' AS ein"), ["ein"]
    )
    assert (
        get_scan_metric(filtered_df, "numOutputRows") <= 50_000
        and filtered_df.count() == 20
    )


def test_extract_archives_does_not_shuffle(spark, awkward_dir):
    assert "Exchange" not in get_physical_plan(
        extract_archives(Warehouse(spark, awkward_dir).read(RETURN_ARCHIVES))
    )


def test_extract_archives_prunes_files_by_year(spark, tmp_path, setting):
    setting("spark.sql.adaptive.enabled", "false")
    for year in ("2023", "2024", "2025"):
        (tmp_path / year).mkdir()
        (tmp_path / year / f"{year}_TEOS_XML_01A.zip").write_bytes(
            build_zip_bytes(["text"])
        )
    members_df = extract_archives(
        read_archive_folder(spark, str(tmp_path)), ArchiveScope(years=[2024])
    )
    assert get_scan_metric(members_df, "numFiles") == 1
