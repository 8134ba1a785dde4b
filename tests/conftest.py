"""Shared fixtures for the Spark session and test data directories."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from exemptlake import Warehouse, build_session
from exemptlake.operators.ordering import SKEW_THRESHOLD_CONFIG_KEY
from exemptlake.plans.catalog import QUERIES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    QueryResult,
    assert_scalable,
    get_physical_plan,
    rows_of,
    sample_dir,
    write_tables,
)

# Group size threshold low enough for small tables to exercise the skew-handling path.
LOW_SKEW_THRESHOLD = "12"


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.driver.memory": "4g",
        # The JVM's optimizing JIT compiler costs more than it saves on tiny tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def check_every_step(spark):
    """Assert that every DataFrame checkpointed or written in any test has a scalable plan."""
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checked_checkpoint(df):
        assert_scalable(get_physical_plan(df))
        return original_checkpoint(df)

    def checked_parquet(writer, path):
        assert_scalable(get_physical_plan(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "checkpoint", checked_checkpoint)
        patch.setattr(DataFrameWriter, "parquet", checked_parquet)
        yield


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def split_small_groups(setting):
    setting(SKEW_THRESHOLD_CONFIG_KEY, LOW_SKEW_THRESHOLD)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir("sf0.01")


@pytest.fixture(scope="module")
def started_queries(request, spark, data_dir, awkward_dir):
    """Submit each catalog query that a selected test in this module takes as its ``name``.

    On tiny tables, single-threaded planning dominates, so running concurrently saves minutes.
    """
    session = spark.newSession()
    if data_dir == awkward_dir:
        session.conf.set(SKEW_THRESHOLD_CONFIG_KEY, LOW_SKEW_THRESHOLD)
    tests = [test for test in request.session.items if test.module is request.module]
    query_names = dict.fromkeys(
        t.callspec.params["name"] for t in tests if "result" in t.fixturenames
    )

    def run_query(name):
        df = QUERIES[name](session, data_dir)
        return QueryResult(rows_of(df), get_physical_plan(df))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}


@pytest.fixture
def result(started_queries, name):
    return started_queries[name].result()


@pytest.fixture
def tables(tmp_path):
    """Return a function that writes the given tables to a directory and returns its path."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)


@pytest.fixture
def warehouse_with(spark, tables):
    """Return a factory for a writable warehouse seeded with the given rows."""
    return lambda **rows_by_table: Warehouse(spark, tables(**rows_by_table))


@pytest.fixture
def stop_at(monkeypatch):
    """Inject and expect a failure just before or just after a job's first write to a table."""

    @contextmanager
    def inject_failure(table, after_writing=False):
        original_commit = Warehouse._commit

        def commit_or_fail(self, target_table, df, kind):
            if target_table is not table or after_writing:
                original_commit(self, target_table, df, kind)
            if target_table is table:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Warehouse, "_commit", commit_or_fail)
            yield

    return inject_failure
