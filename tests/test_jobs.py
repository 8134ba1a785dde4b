"""Tests for batch job options, ledger rows, reports and recovery after interruption."""

import json
from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from exemptlake import Warehouse
from exemptlake.analytics.commentary import analysis_backlog
from exemptlake.jobs.analyses import write_ai_analyses
from exemptlake.jobs.backfill import backfill_filing_fields
from exemptlake.jobs.integrity import VIOLATIONS, cascade_delete, check_constraints
from exemptlake.jobs.personnel import load_personnel
from exemptlake.jobs.rebuild import rebuild_from_landing
from exemptlake.schema import (
    FILINGS,
    ORG_DOCUMENTS,
    ORGANIZATIONS,
    PERSONNEL,
    PROMOTED_FIELDS,
    RETURN_ARCHIVES,
    SEARCH_PAGES,
)
from exemptlake.sources.archives import (
    ArchiveScope,
    read_archive_folder,
    select_archives,
)
from tests.builders import (
    LANDED_AT,
    NOW,
    archive,
    document,
    filing,
    officer,
    organization,
    person,
    search_page,
    xml_return,
    build_zip_bytes,
)
from tests.support import assert_same_rows, collect_column, rows_of, drop_columns

A, B, C = "000000001", "000000002", "000000003"
LATER = NOW + timedelta(days=1)


def test_backfill_preserves_other_columns_and_is_idempotent(spark, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir).branch()
    before = rows_of(warehouse.read(FILINGS))
    assert backfill_filing_fields(warehouse) == len(before)
    after = rows_of(warehouse.read(FILINGS))
    assert_same_rows(
        drop_columns(after, *PROMOTED_FIELDS), drop_columns(before, *PROMOTED_FIELDS)
    )
    backfill_filing_fields(warehouse)
    assert_same_rows(rows_of(warehouse.read(FILINGS)), after)


@pytest.mark.parametrize("root", ["here", "moved there"])
def test_duplicate_archives_use_earliest_delivery_regardless_of_root_path(
    warehouse_with, tmp_path, root
):
    warehouse = warehouse_with(
        organizations=[organization(A)], filings=[filing(1, A, "202212")]
    )
    for delivery_id in (4, 6, 1, 3, 5, 2):
        folder = tmp_path / root / f"drop_{delivery_id:07d}" / "2023"
        folder.mkdir(parents=True)
        content = build_zip_bytes([xml_return(A, 2022, officer("Pat A", delivery_id))])
        (folder / "2023_TEOS_XML_01A.zip").write_bytes(content)
    load_personnel(
        warehouse, read_archive_folder(warehouse.spark, str(tmp_path / root))
    )
    assert collect_column(warehouse.read(PERSONNEL), "compensation") == [1]


@pytest.mark.parametrize("resume_on", ["archive_year", None])
def test_amended_return_adds_personnel_to_loaded_year(warehouse_with, resume_on):
    amended = xml_return(A, 2022, officer("Pat A", "2"), officer("Sam B", "3"))
    warehouse = warehouse_with(
        organizations=[organization(A)],
        filings=[filing(1, A, "202212")],
        personnel=[person(1, A, 2022, "Pat A", 1)],
        return_archives=[archive(1, 2023, [amended])],
    )
    archives_df = warehouse.read(RETURN_ARCHIVES)
    load_personnel(
        warehouse, archives_df, scope=ArchiveScope(years=[2023]), resume_on=resume_on
    )
    assert collect_column(warehouse.read(PERSONNEL), "compensation") == [1, 3]


def test_interrupted_rebuild_completes_on_rerun(
    spark, warehouse_with, stop_at, tmp_path
):
    high_revenue_filing = {
        "tax_prd": 202212,
        "totrevenue": 2e7,
        "compnsatncurrofcr": 9e4,
    }
    landing = warehouse_with(
        search_pages=[search_page(1, 0, [{"ein": A}])],
        org_documents=[document(1, A, [high_revenue_filing])],
        return_archives=[archive(1, 2023, [xml_return(A, 2022, officer("Pat A"))])],
    )
    warehouse = Warehouse(spark, tmp_path / "built")
    export_path = str(tmp_path / "csv")
    with stop_at(PERSONNEL):
        rebuild_from_landing(warehouse, landing, export_path)
    (filing_id,) = collect_column(warehouse.read(FILINGS), "id")
    report_df = rebuild_from_landing(warehouse, landing, export_path)
    assert report_df.select("filing_id", "person_name").collect() == [
        (filing_id, "Pat A")
    ]


def test_check_constraints_reports_each_violating_row(warehouse_with):
    rows = [
        filing(1, A, "202212"),
        filing(2, A, "202212"),
        filing(3, A, None),
        filing(3, A, None, state="ILL", zipcode="x" * 11),
        filing(5, B, "202212"),
    ]
    warehouse = warehouse_with(organizations=[organization(A)], filings=rows)
    counts_df = check_constraints(warehouse, [FILINGS])
    assert collect_column(counts_df, "violations", order="rule") == [1, 1, 2, 2, 2]
    actual = [
        f"{row.rule} {row.row_key}"
        for row in warehouse.read(VIOLATIONS).distinct().collect()
    ]
    expected = [
        "foreign_key 5",
        "length 3",
        "not_null 3",
        "primary_key 3",
        "unique 1",
        "unique 2",
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("stopped_table", [FILINGS, ORGANIZATIONS])
def test_interrupted_cascade_delete_leaves_no_orphans(
    warehouse_with, stop_at, stopped_table
):
    warehouse = warehouse_with(
        organizations=[organization(A), organization(B)],
        filings=[filing(1, A, "202212"), filing(2, B, "202212")],
        personnel=[
            person(n, A, 2022, f"P{n}", 1, filing_id=n or None) for n in (0, 1, 2)
        ],
    )
    with stop_at(stopped_table):
        cascade_delete(warehouse, organizations=col("ein") == A)
    assert collect_column(warehouse.read(PERSONNEL), "id") == [0, 2]
    assert collect_column(warehouse.read(ORGANIZATIONS), "ein") == [A, B]

    cascade_delete(warehouse, organizations=col("ein") == A)
    assert collect_column(warehouse.read(FILINGS), "ein") == [B]
    assert cascade_delete(warehouse, organizations=col("ein") == A).isEmpty()
