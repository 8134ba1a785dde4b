"""Tests for warehouse storage, the shared directory and file exports."""

import csv
import io
import json
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import explode, lit

from exemptlake import Warehouse
from exemptlake.jobs.export import publish_filings_by_year, read_published_filings
from exemptlake.schema import FILINGS, PERSONNEL, Table
from exemptlake.session import (
    CHECKPOINT_DIR_CONFIG_KEY,
    new_scratch_path,
    scratch_tables,
    get_shared_dir,
)
from exemptlake.sources.exports import write_csv, write_json
from exemptlake.sources.folders import HadoopPath
from tests.builders import filing, person
from tests.support import assert_same_rows, collect_column, rows_of

NOTES_TABLE = Table("notes", {"id": "bigint", "text": "string"}, key=("id",))


def create_notes_df(spark, text, *ids):
    return spark.range(1).select(
        explode(lit(list(ids))).alias("id"), lit(text).alias("text")
    )


def read_note_texts(warehouse):
    return "".join(collect_column(warehouse.read(NOTES_TABLE), "text", order="id"))


def test_missing_table_reads_as_empty_with_expected_columns(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "nothing")
    assert warehouse.read(FILINGS).columns == [*FILINGS.columns, *FILINGS.derived()]
    assert warehouse.read(FILINGS).isEmpty() and warehouse.greatest_id(FILINGS) == 0


def test_writes_apply_in_order_and_compaction_preserves_data(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "with space")
    warehouse.replace(NOTES_TABLE, create_notes_df(spark, "a", 1, 2, 3))
    initial_df = warehouse.read(NOTES_TABLE)
    warehouse.append(NOTES_TABLE, create_notes_df(spark, "b", 4))
    warehouse.upsert(NOTES_TABLE, create_notes_df(spark, "c", 2, 3, 5))
    assert read_note_texts(warehouse) == "accbc"
    warehouse.append(NOTES_TABLE, create_notes_df(spark, "d", 6, 7))
    warehouse.upsert(NOTES_TABLE, create_notes_df(spark, "e", 3, 7))
    assert (
        read_note_texts(warehouse) == "acebcde"
        and warehouse.greatest_id(NOTES_TABLE) == 7
    )

    warehouse.compact(NOTES_TABLE, min_share=100)
    assert len(warehouse.folders(NOTES_TABLE)) == 5
    warehouse.compact(NOTES_TABLE)
    assert (
        len(warehouse.folders(NOTES_TABLE)) == 1
        and read_note_texts(warehouse) == "acebcde"
    )
    assert initial_df.count() == 3


def test_year_partitions_across_versions_preserve_all_rows(warehouse_with):
    years = [2021, 2022, None, -1, 2022]
    rows = [
        person(personnel_id, "A", year, "Pat A", 1)
        for personnel_id, year in enumerate(years)
    ]
    warehouse = warehouse_with(personnel=rows)
    personnel_df = warehouse.read(PERSONNEL)
    warehouse.replace(PERSONNEL, personnel_df.filter("id = 2"))
    for condition in ("id < 2", "false", "id > 2"):
        warehouse.append(PERSONNEL, personnel_df.filter(condition))
    assert warehouse.read(PERSONNEL).dtypes == personnel_df.dtypes
    assert_same_rows(rows_of(warehouse.read(PERSONNEL)), rows_of(personnel_df))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = [
            HadoopPath(spark, path) for path in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)


def test_failed_write_is_not_visible_to_readers(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(NOTES_TABLE, create_notes_df(spark, "a", 1))
    failing_df = spark.range(100).selectExpr(
        "id", "IF(id = 99, raise_error('lost'), 'x') AS text"
    )
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(NOTES_TABLE, failing_df)
    assert read_note_texts(warehouse) == "a"
    warehouse.replace(NOTES_TABLE, create_notes_df(spark, "b", 1))
    assert read_note_texts(warehouse) == "b"


def test_branch_writes_do_not_modify_base(spark, tmp_path):
    base = Warehouse(spark, tmp_path)
    base.upsert(NOTES_TABLE, create_notes_df(spark, "a", 1, 2))
    base.upsert(NOTES_TABLE, create_notes_df(spark, "b", 2))
    branch = base.branch()
    branch.upsert(NOTES_TABLE, create_notes_df(spark, "c", 2, 3))
    assert (read_note_texts(base), read_note_texts(branch)) == ("ab", "acc")


def test_scratch_path_uses_configured_checkpoint_dir():
    mock_spark = Mock(
        **{"conf.get.side_effect": {CHECKPOINT_DIR_CONFIG_KEY: "hdfs:///shared/"}.get}
    )
    assert new_scratch_path(mock_spark, "test").startswith("hdfs:///shared/test-")
    mock_spark.sparkContext.setCheckpointDir.assert_not_called()


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONFIG_KEY):
        get_shared_dir(mock_spark)


def test_csv_matches_standard_library_byte_for_byte(spark, tmp_path):
    values = [
        "a\nb",
        "a\rb",
        "a\r\nb",
        " a\t",
        'a "b"',
        "a,b",
        "#1",
        "C\\O",
        "é🌿",
        "",
        None,
    ]
    rows = [
        (text, flag, Decimal("-0.50"))
        for text in values
        for flag in (True, False, None)
    ]
    df = spark.createDataFrame(rows, "text string, flag boolean, share decimal(27,2)")
    assert write_csv(df.coalesce(1), str(tmp_path / "rows")) == len(rows)
    expected = io.StringIO()
    csv.writer(expected).writerows([df.columns, *rows])
    (part_file,) = (tmp_path / "rows").glob("part-*.csv")
    assert part_file.read_bytes().decode() == expected.getvalue()

    assert write_csv(df.limit(0), str(tmp_path / "none")) == 0
    (part_file,) = (tmp_path / "none").glob("part-*.csv")
    assert part_file.read_bytes() == b"text,flag,share\r\n"


def test_csv_part_files_have_headers_and_preserve_row_order(spark, tmp_path):
    write_csv(spark.range(0, 24, 1, 12).selectExpr("id + 0"), str(tmp_path / "rows"))
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("rows/part-*.csv"))
    ]
    assert parts == [["(id + 0)", str(n), str(n + 1)] for n in range(0, 24, 2)]


def test_json_preserves_null_fields(spark, tmp_path):
    write_json(
        spark.sql("SELECT int(NULL) AS a, struct(int(NULL) AS c) AS b"),
        str(tmp_path / "j"),
    )
    (part_file,) = (tmp_path / "j").glob("part-*")
    assert json.loads(part_file.read_text()) == {"a": None, "b": {"c": None}}


def test_republishing_year_overwrites_only_that_partition(
    spark, warehouse_with, tmp_path
):
    rows = [
        filing(1, "1", "202212", state=""),
        filing(2, "1", "202312"),
        filing(3, "2", "202312"),
    ]
    filings_df = warehouse_with(filings=rows).read(FILINGS)
    path = str(tmp_path / "published")
    publish_filings_by_year(filings_df, path)
    published_df = read_published_filings(spark, path)
    assert published_df.dtypes == filings_df.dtypes
    assert_same_rows(rows_of(published_df), rows_of(filings_df))

    publish_filings_by_year(filings_df.filter("id = 3"), path, years=[2023])
    assert collect_column(read_published_filings(spark, path), "id") == [1, 3]
    single_year_df = read_published_filings(spark, path, years=[2022])
    assert [
        "tax_prd_yr=2022" in file_path for file_path in single_year_df.inputFiles()
    ] == [True]
