"""Tests for streaming with late data and recovery from failures between a write and its checkpoint commit."""

import os
import uuid

import pyarrow.parquet as pq
import pytest

from exemptlake import Warehouse, schema
from exemptlake.sources.archives import read_archive_folder
from exemptlake.streaming import loads, monitors, snapshots
from exemptlake.streaming.arrivals import (
    read_table_stream,
    start_stream,
    state_partitions,
)
from tests.builders import (
    document,
    filing,
    officer,
    organization,
    person,
    return_file,
    search_page,
    xml_return,
    build_zip_bytes,
)
from tests.support import to_arrow_table, collect_column

A = "000000001"


class StreamSource:
    """A file-based streaming source that tests feed with rows for one table."""

    def __init__(self, spark, table, base_dir):
        self._table = table
        self._folder = base_dir / f"{table.name}.parquet"
        self._folder.mkdir()
        self.stream = read_table_stream(
            Warehouse(spark, base_dir), table, bytes_per_batch=1
        )

    def deliver(self, *rows):
        path = self._folder / f"{uuid.uuid4()}.parquet"
        pq.write_table(to_arrow_table(self._table, list(rows)), path)
        return path


@pytest.fixture
def inbox(spark, tmp_path):
    return lambda table: StreamSource(spark, table, tmp_path)


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        organizations=[organization(A)], filings=[filing(1, A, "202212")]
    )


def read_sorted_rows(warehouse, table, *columns):
    return sorted(warehouse.read(table).select(*columns).collect())


def get_batch_sizes(warehouse, stream_df):
    sizes = []
    query = start_stream(
        warehouse, "test", stream_df, lambda df: sizes.append(df.count()), [], None
    )
    query.awaitTermination()
    return sorted(sizes)


def test_table_stream_reads_warehouse_writes_incrementally(warehouse_with):
    warehouse = warehouse_with(filings=[filing(n, str(n), "202212") for n in range(10)])
    filings_df = warehouse.read(schema.FILINGS)
    stream_df = read_table_stream(warehouse, schema.FILINGS)
    assert get_batch_sizes(warehouse, stream_df) == [10]
    warehouse.upsert(schema.FILINGS, filings_df.filter("id < 2"))
    warehouse.compact(schema.FILINGS, min_share=0)
    warehouse.append(
        schema.FILINGS, filings_df.filter("id = 9").withColumn("id", filings_df.id + 1)
    )
    assert get_batch_sizes(warehouse, stream_df) == [3]
    assert get_batch_sizes(
        warehouse.branch(), read_table_stream(warehouse, schema.FILINGS)
    ) == [11]


def test_micro_batches_respect_byte_limit(spark, tmp_path):
    spark.range(0, 10, 1, 5).write.parquet(str(tmp_path / "filings.parquet"))
    max_file_size = max(
        file.stat().st_size for file in tmp_path.glob("filings.parquet/part-*")
    )
    warehouse = Warehouse(spark, tmp_path)
    assert get_batch_sizes(
        warehouse, read_table_stream(warehouse, schema.FILINGS, 2 * max_file_size)
    ) == [2, 4, 4]


def test_state_store_uses_rocksdb_with_requested_partition_count(spark, warehouse):
    with state_partitions(spark, 3):
        query = snapshots.stream_latest_filings(
            warehouse, read_table_stream(warehouse, schema.FILINGS)
        )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    query.awaitTermination()
    (state_operator,) = query.lastProgress.stateOperators
    assert (
        state_operator.numShufflePartitions == 3
        and "rocksdbPutCount" in state_operator.customMetrics
    )


def test_reads_file_with_old_modification_time(warehouse, inbox):
    filings = inbox(schema.FILINGS)
    filings.deliver(filing(1, A, "202212"))
    assert get_batch_sizes(warehouse, filings.stream) == [1]
    os.utime(
        filings.deliver(filing(2, A, "201812"), filing(3, A, "201912")), (10**9, 10**9)
    )
    assert get_batch_sizes(warehouse, filings.stream) == [2]


def test_late_arriving_earlier_archive_takes_precedence(
    spark, warehouse, stop_at, tmp_path
):
    def write_archive(year, *officers):
        archive_dir = tmp_path / "zips" / str(year)
        archive_dir.mkdir(parents=True)
        (archive_dir / f"{year}_TEOS_XML_01A.zip").write_bytes(
            build_zip_bytes([xml_return(A, 2022, *officers)])
        )

    def run_stream():
        archives_df = read_archive_folder(
            spark, str(tmp_path / "zips"), bytes_per_batch=1
        )
        loads.stream_personnel(warehouse, archives_df).awaitTermination()

    write_archive(2024, officer("Pat A", "2"))
    with stop_at(schema.PERSONNEL, after_writing=True):
        run_stream()
    (first_id,) = collect_column(warehouse.read(schema.PERSONNEL), "id")

    write_archive(2023, officer("Pat A", "1"), officer("Sam B", "5"))
    run_stream()
    pat, sam = read_sorted_rows(
        warehouse, schema.PERSONNEL, "person_name", "compensation", "id"
    )
    assert (
        pat == ("Pat A", 1, first_id) and sam[:2] == ("Sam B", 5) and sam.id > first_id
    )


def test_late_arriving_older_document_updates_only_first_value_columns(
    warehouse, inbox, stop_at
):
    documents = inbox(schema.ORG_DOCUMENTS)

    def build_document(version):
        return document(
            version,
            A,
            [{"tax_prd": 202312, "totrevenue": version, "payrolltx": version}],
        )

    documents.deliver(build_document(5))
    with stop_at(schema.FILINGS, after_writing=True):
        loads.stream_filing_upserts(warehouse, documents.stream).awaitTermination()
    new_id = warehouse.greatest_id(schema.FILINGS)

    documents.deliver(build_document(3))
    loads.stream_filing_upserts(warehouse, documents.stream).awaitTermination()
    actual_rows = read_sorted_rows(
        warehouse, schema.FILINGS, "id", "totrevenue", "payrolltx"
    )
    assert actual_rows == [(1, 20_000_000, None), (new_id, 5, 3)]


def test_successful_retry_marks_failed_crawl_complete(warehouse, inbox, stop_at):
    pages = inbox(schema.SEARCH_PAGES)
    read_args = (monitors.CRAWL_PROGRESS, "pages", "records", "progress")
    pages.deliver(search_page(2, 0, [], http_status=500), search_page(3, 1, [{}]))
    with stop_at(monitors.CRAWL_PROGRESS, after_writing=True):
        monitors.stream_crawl_progress(warehouse, pages.stream).awaitTermination()
    assert read_sorted_rows(warehouse, *read_args) == [(0, 0, "failed")]

    pages.deliver(search_page(4, 0, [{}] * 25), search_page(1, 1, [{}] * 25))
    monitors.stream_crawl_progress(warehouse, pages.stream).awaitTermination()
    assert read_sorted_rows(warehouse, *read_args) == [(2, 26, "complete")]


def test_fetch_health_deduplicates_fetches(warehouse, inbox, stop_at):
    pages = inbox(schema.SEARCH_PAGES)
    documents = inbox(schema.ORG_DOCUMENTS)
    pages.deliver(search_page(1, 0, []))
    with stop_at(monitors.FETCH_HEALTH, after_writing=True):
        monitors.stream_fetch_health(
            warehouse, pages.stream, documents.stream
        ).awaitTermination()

    pages.deliver(search_page(1, 0, []), search_page(2, 0, [], http_status=None))
    documents.deliver(document(1, A, [], http_status=404))
    monitors.stream_fetch_health(
        warehouse, pages.stream, documents.stream
    ).awaitTermination()
    counts = read_sorted_rows(
        warehouse, monitors.FETCH_HEALTH, "source", "fetches", "ok", "not_found"
    )
    assert counts == [("org_documents", 1, 0, 1), ("search_pages", 2, 1, 0)]


def test_return_matches_late_arriving_filing_across_restarts(warehouse, inbox, stop_at):
    returns = inbox(schema.RETURN_FILES)
    filings = inbox(schema.FILINGS)
    read_args = (snapshots.RETURN_MATCHES, "file_id", "candidates", "filing_id")

    def run_stream():
        snapshots.stream_match_returns(
            warehouse, returns.stream, filings.stream
        ).awaitTermination()

    returns.deliver(return_file(1, xml_return(A, 2023)))
    run_stream()
    assert read_sorted_rows(warehouse, *read_args) == [(1, 0, None)]
    filings.deliver(filing(9, A, "202306"))
    with stop_at(snapshots.RETURN_MATCHES):
        run_stream()
    filings.deliver(filing(4, A, "202312"))
    run_stream()
    assert read_sorted_rows(warehouse, *read_args) == [(1, 2, 4)]


def test_latest_filings_ignores_older_and_implausible_filings(
    warehouse, inbox, stop_at
):
    filings = inbox(schema.FILINGS)
    filings.deliver(filing(1, A, "202212"))
    with stop_at(snapshots.LATEST_FILINGS):
        snapshots.stream_latest_filings(warehouse, filings.stream).awaitTermination()
    filings.deliver(filing(2, A, "202206"), filing(3, A, "202312", expenses=10**9))
    snapshots.stream_latest_filings(warehouse, filings.stream).awaitTermination()
    assert read_sorted_rows(warehouse, snapshots.LATEST_FILINGS, "filing_id") == [(1,)]


def test_late_rows_raise_correct_and_withdraw_alerts(spark, warehouse, inbox, stop_at):
    personnel = inbox(schema.PERSONNEL)
    personnel.deliver(
        *(
            person(1 + n, A, 2020, name, 100)
            for n, name in enumerate(["Pat A", None, "Kim C"])
        ),
        person(11, A, 2022, "Pat A", 130),
        person(12, A, 2022, None, 200),
        person(13, A, 2022, "Kim C", 110),
    )
    with stop_at(snapshots.PAY_ALERTS, after_writing=True):
        snapshots.stream_pay_alerts(warehouse, personnel.stream).awaitTermination()
    assert collect_column(snapshots.get_active_alerts(warehouse), "personnel_id") == [
        11,
        12,
    ]

    late_pay_by_name = {"Pat A": 115, None: 110, "Kim C": 85}
    personnel.deliver(
        *(
            person(21 + n, A, 2021, *entry)
            for n, entry in enumerate(late_pay_by_name.items())
        )
    )
    snapshots.stream_pay_alerts(warehouse, personnel.stream).awaitTermination()
    statuses = read_sorted_rows(
        warehouse, snapshots.PAY_ALERTS, "personnel_id", "status"
    )
    assert statuses == [(11, "withdrawn"), (12, "corrected"), (13, "raised")]
    folders = warehouse.folders(snapshots.PAY_ALERTS)
    assert [spark.read.parquet(folder.path).count() for folder in folders] == [2, 0, 3]


def test_compensation_correction_withdraws_alert(warehouse_with):
    rows = [person(1, A, 2021, "Pat A", 100), person(2, A, 2022, "Pat A", 1000)]
    warehouse = warehouse_with(personnel=rows)
    personnel_df = read_table_stream(warehouse, schema.PERSONNEL)
    snapshots.stream_pay_alerts(warehouse, personnel_df).awaitTermination()
    incorrect_pay_df = warehouse.read(schema.PERSONNEL).filter("id = 2")
    warehouse.upsert(
        schema.PERSONNEL, incorrect_pay_df.replace(1000, 100, "compensation")
    )
    snapshots.stream_pay_alerts(warehouse, personnel_df).awaitTermination()
    assert read_sorted_rows(
        warehouse, snapshots.PAY_ALERTS, "personnel_id", "status"
    ) == [(2, "withdrawn")]
