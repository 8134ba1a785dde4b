"""Tests for personnel report shuffle counts and join correctness on edge-case and skewed data."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from exemptlake import Warehouse
from exemptlake.operators import joins
from exemptlake.operators.ordering import SKEW_THRESHOLD_CONFIG_KEY, OrderedGroups
from exemptlake.plans.catalog import QUERIES
from exemptlake.reports import profiles
from exemptlake.reports.personnel import personnel_export
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL
from tests.builders import filing, organization, person
from tests.support import (
    assert_same_rows,
    collect_column,
    get_exchange_columns,
    rows_of,
    run_sql_query,
    write_tables,
)

# For the tables below, these thresholds respectively split no keys, EIN F only, and both
# EIN F and its placeholder-name group.
SKEW_THRESHOLDS = ["100000", "400", "12"]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    # Synthetic records covering a missing EIN, name, year or filing, and mismatched filing IDs.
    people = [
        person(1, "A", 2021, "PAT LEE", 100, filing_id=1),
        person(2, "A", 2022, "PAT LEE", 130, filing_id=2),
        person(3, "A", 2022, None, 50, None, filing_id=2),
        person(4, "A", 2021, None, 40, filing_id=None),
        person(5, "A", None, "PAT LEE", None, filing_id=2),
        person(6, None, 2021, "SAM ROE", 10, filing_id=2),
        person(7, None, 2022, "SAM ROE", 20, filing_id=3),
        person(8, "B", 2022, "PAT LEE", 70, filing_id=2),
        person(9, "B", 2020, "PAT LEE", 60, filing_id=99),
        person(10, "", 2022, "", 0, "", filing_id=3),
        person(11, "X", 2022, "KIM DO", 80, filing_id=4),
        person(12, "A", 2023, "PAT LEE", 150, filing_id=2),
    ]
    people += [
        person(
            n,
            "F",
            2021 + n % 2,
            f"P{n // 4}" if n % 3 else "VACANT",
            n,
            filing_id=5 + n % 2,
        )
        for n in range(100, 190)
    ]
    filings = [filing(1, "A", "202112", 5_000_000), filing(2, "A", "202212")]
    filings += [filing(3, "B", "202212"), filing(4, "X", "202212")]
    filings += [filing(5, "F", "202112"), filing(6, "F", "202212")]
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        organizations=[organization(ein) for ein in "ABBF"],
        filings=[*filings, filing(3, "B", "202112")],
        personnel=[*people, people[1]],
    )


@pytest.fixture
def plain_plans(setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_personnel_export_shuffles_personnel_once(
    spark, odd_dir, plain_plans, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "_MAX_PUSHED_KEYS", 0)
    tables = map(Warehouse(spark, odd_dir).read, (PERSONNEL, FILINGS, ORGANIZATIONS))
    report_df = personnel_export(*tables)
    assert sum("title" in columns for columns in get_exchange_columns(report_df)) == 1
    assert all(
        columns == {"_key_hash"}
        for columns in get_exchange_columns(report_df, "BroadcastExchange")
    )


def test_roster_report_selects_personnel_in_one_shuffle(
    spark, odd_dir, plain_plans, monkeypatch
):
    materialize_spy = Mock(wraps=profiles.materialize)
    monkeypatch.setattr(profiles, "materialize", materialize_spy)
    QUERIES["roster_report"](spark, odd_dir)
    (personnel_df,) = materialize_spy.call_args.args
    assert (
        sum("title" in columns for columns in get_exchange_columns(personnel_df)) == 1
    )
    assert not get_exchange_columns(personnel_df, "BroadcastExchange")


@pytest.mark.parametrize("heavy_rows", SKEW_THRESHOLDS)
def test_roster_report_matches_sql_on_edge_cases(spark, odd_dir, setting, heavy_rows):
    setting(SKEW_THRESHOLD_CONFIG_KEY, heavy_rows)
    rows = rows_of(QUERIES["roster_report"](spark, odd_dir))
    assert_same_rows(rows, run_sql_query(odd_dir, "roster_report"))


def test_roster_report_filters_by_year(spark, odd_dir):
    tables = map(Warehouse(spark, odd_dir).read, (ORGANIZATIONS, FILINGS, PERSONNEL))
    report_df = profiles.roster_report(*tables, year=2023)
    rows = report_df.select("personnel_id", "position", "prior_text").collect()
    assert rows == [(12, 1, "$130")]


@pytest.mark.parametrize("member", ["id", "0"])
def test_bundled_colocates_small_groups_and_distributes_skewed_key(
    spark, setting, member
):
    setting(SKEW_THRESHOLD_CONFIG_KEY, "1000")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(8000).selectExpr(
        "id", "IF(id < 4000, NULL, id % 400) AS key", f"{member} AS member"
    )
    partitioned_df = (
        OrderedGroups.of(df, ["key", "member"], ["id"]).bundled(["key"]).rows
    )
    partition_ids_df = partitioned_df.withColumn("task", spark_partition_id())
    partition_counts_df = partition_ids_df.groupBy("key").agg(
        count_distinct("task").alias("tasks")
    )
    skewed_key_count, *other_counts = collect_column(
        partition_counts_df, "tasks", order="key"
    )
    assert skewed_key_count >= 4 and set(other_counts) == {1}
