"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from exemptlake import schema
from exemptlake.plans.catalog import expected_sql
from exemptlake.schema import Table

INPUT_TABLES = (
    *schema.STORED_TABLES,
    schema.SEARCH_PAGES,
    schema.ORG_DOCUMENTS,
    schema.RETURN_ARCHIVES,
    schema.RETURN_FILES,
    schema.PROFILE_REQUESTS,
    schema.SAVED_SEARCHES,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(5,1)": pa.decimal128(5, 1),
    "decimal(10,6)": pa.decimal128(10, 6),
}


class QueryResult(NamedTuple):
    """A query's result rows and physical plan."""

    rows: list[dict]
    plan: str

    @property
    def tuples(self) -> list[tuple]:
        """The rows as a sorted list of tuples."""
        return sorted(tuple(row.values()) for row in self.rows)


def parametrize_queries(*names: str):
    """Parametrize a test so its ``result`` fixture runs each named catalog query."""
    return pytest.mark.parametrize("name", names)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as text (the final plan if the DataFrame has been executed)."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_exchange_columns(
    frame: DataFrame, node_name: str = "Exchange"
) -> list[set[str]]:
    """Return the columns of each ``node_name`` exchange. The plan must be built with AQE off."""
    column_sets = []
    nodes = [frame._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == node_name:
            column_sets.append(set(node.schema().fieldNames()))
        nodes += map(node.children().apply, range(node.children().size()))
    return column_sets


def assert_scalable(plan: str) -> None:
    """Assert that the plan has no joins without join keys and no row-at-a-time Python UDFs."""
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan, plan


def sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def to_arrow_table(table: Table, rows: list[dict]) -> pa.Table:
    """Convert ``rows`` to Arrow using the input schema, which omits columns added only by jobs."""
    types = {
        name: _ARROW_TYPES[data_type]
        for name, data_type in table.types.items()
        if data_type != schema.ARRIVAL_ORDER_TYPE and name not in schema.PROMOTED_FIELDS
    }
    return pa.Table.from_pylist(rows, pa.schema(types))


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder``. Omitted tables are empty; omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        arrow_table = to_arrow_table(table, rows.pop(table.name, []))
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    """Read an input table without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def rows_of(frame: DataFrame) -> list[dict]:
    """Collect a DataFrame as plain dictionaries, with timestamps in UTC."""
    return frame.toArrow().to_pylist()


def collect_column(frame: DataFrame, name: str, order: str | None = None) -> list:
    """Collect one column, sorted by the ``order`` column or, by default, its own values."""
    return [row[name] for row in rows_of(frame.orderBy(order or name))]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view on each input table."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def run_sql_query(data_dir: str, name: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB against the tables in ``data_dir``."""
    return connect_duckdb(data_dir).sql(expected_sql(name)).to_arrow_table().to_pylist()


def drop_columns(rows: Iterable[dict], *names: str) -> list[dict]:
    """Return the rows without the named columns."""
    return [
        {name: value for name, value in row.items() if name not in names}
        for row in rows
    ]


def _normalize_value(name: str, value: object) -> object:
    if name.endswith("_json") and value is not None:
        try:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        except ValueError:
            return value
    return value.normalize() + 0 if isinstance(value, Decimal) else value


def _normalize_and_sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> list:
        return [
            (v is None, "" if isinstance(v, float) else str(v))
            for _, v in sorted(row.items())
        ]

    normalized = (
        {name: _normalize_value(name, value) for name, value in row.items()}
        for row in rows
    )
    return sorted(normalized, key=sort_key)


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match, ignoring order, floating-point rounding and JSON formatting."""
    actual = _normalize_and_sort_rows(actual)
    expected = _normalize_and_sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row.keys() == expected_row.keys(), (
            actual_row.keys() ^ expected_row.keys()
        )
        for name, value in actual_row.items():
            if isinstance(value, float) and expected_row[name] is not None:
                matches = math.isclose(
                    value, expected_row[name], rel_tol=1e-9, abs_tol=1e-15
                )
            else:
                matches = value == expected_row[name]
            assert (
                matches
            ), f"{name}: {value!r} is not {expected_row[name]!r} in {actual_row} against {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
