"""Tests comparing every query expressible in SQL with its reference SQL run in DuckDB."""

import pytest

from exemptlake.plans.catalog import QUERIES, expected_sql
from exemptlake.schema import FILINGS
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    read_input_rows,
    run_sql_query,
    drop_columns,
    write_tables,
)


@parametrize_queries(*filter(expected_sql, QUERIES))
def test_query_matches_reference_sql(result, data_dir, name):
    assert result.rows
    assert_same_rows(result.rows, run_sql_query(data_dir, name))


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("scan_search_pages", "search_records"),
        ("scan_filing_documents", "filing_elements"),
        ("map_filings", "mapped_filings"),
    ],
)
def test_query_matches_reference_sql_ignoring_json_formatting(
    result, data_dir, statement
):
    assert_same_rows(result.rows, run_sql_query(data_dir, statement))


@parametrize_queries("analyst_briefs")
def test_briefs_contain_all_three_sections_in_order(result, data_dir):
    assert_same_rows(
        drop_columns(result.rows, "brief"), run_sql_query(data_dir, "brief_lines")
    )
    for row in result.rows:
        remaining = row["brief"]
        for section in ("identity_line", "finance_lines", "people_lines"):
            remaining = remaining[remaining.index(row[section]) + len(row[section]) :]


@parametrize_queries("organization_profiles")
def test_profiles_nest_filing_histories_and_active_rosters(result, data_dir):
    def get_expected_rows(statement, *excluded_columns):
        return drop_columns(run_sql_query(data_dir, statement), *excluded_columns)

    first_pages = [row for row in result.rows if row["roster_page"] == 1]
    filings = [
        {"ein": row["ein"], "position": position, **entry}
        for row in first_pages
        for position, entry in enumerate(row["filings"], start=1)
    ]
    people = [
        {
            "ein": row["ein"],
            "tax_prd_yr": row["active_year"],
            "position": position,
            **entry,
        }
        for row in result.rows
        for position, entry in enumerate(
            row["personnel"], start=500 * row["roster_page"] - 499
        )
    ]
    prior_year_columns = ("prev_yr_revenue", "prior_yr_margin")
    assert_same_rows(
        filings, get_expected_rows("stored_histories", "tax_prd", *prior_year_columns)
    )
    assert_same_rows(people, get_expected_rows("active_rosters", "personnel_id"))
    assert all(row["active_filing"] == row["filings"][0] for row in first_pages)


@pytest.mark.parametrize(
    ("name", "statement", "absent"),
    [
        ("stream_filing_upserts", "refreshed_filings", ("ingested_at", "action")),
    ],
)
def test_upserted_filings_match_reference_sql_ignoring_new_ids(
    result, data_dir, tmp_path, statement, absent
):
    upserted = result.rows
    max_existing_id = max(row["id"] for row in read_input_rows(data_dir, "filings"))
    assert len({row["id"] for row in upserted}) == len(upserted)
    masked_rows = [
        row | {"id": None} if row["id"] > max_existing_id else row for row in upserted
    ]
    expected = drop_columns(run_sql_query(data_dir, statement), *absent)
    assert_same_rows(drop_columns(masked_rows, *FILINGS.derived()), expected)

    ratios = run_sql_query(write_tables(tmp_path, filings=upserted), "filing_ratios")
    assert_same_rows(
        [{name: row[name] for name in ratios[0]} for row in upserted], ratios
    )
