"""Table access helpers for the predefined queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from exemptlake.schema import Table
from exemptlake.session import configure
from exemptlake.sources.warehouse import Warehouse

# All predefined queries use this as the current time so that their results are reproducible.
AS_OF = datetime(2026, 7, 1, tzinfo=UTC)


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Configure the session for the jobs and open ``data_dir`` as a warehouse."""
    return Warehouse(configure(spark), data_dir)


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse seeded from ``data_dir`` that writes to a separate location."""
    return open_warehouse(spark, data_dir).branch()


def read(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``data_dir``."""
    return list(map(open_warehouse(spark, data_dir).read, tables))
