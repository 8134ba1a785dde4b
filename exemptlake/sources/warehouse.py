"""Warehouse tables stored as immutable, versioned Parquet folders.

A Spark job can't safely overwrite the files that it reads, so every write goes to a new folder::

    filings.parquet                     optional input table with the initial data
    filings/00000001-upsert             rows that replace those with the same key
    filings/00000002-by-year-full       full snapshot that supersedes all earlier versions
    personnel/00000001-by-year-append   rows with new keys

A ``by-year`` version is partitioned by year, and every file is sorted by EIN. Year filters
therefore prune partitions, and EIN filters decode only a few pages of each file.

Concurrent jobs must not modify the same row, and replacing or compacting a table requires
exclusive write access. Concurrent reads are always safe.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, row_number

from exemptlake.schema import Table
from exemptlake.session import new_scratch_path
from exemptlake.sources.folders import (
    HadoopPath,
    list_committed_versions,
    version_number,
    row_source_version,
    write_version,
)

_FULL = "full"
_APPEND = "append"
_UPSERT = "upsert"
_INPUT_TABLE_SUFFIX = ".parquet"
_YEAR_PARTITIONED_LABEL = "by-year"

# Bloom filters let selective EIN lookups skip nearly all row groups, as an index would.
_EIN_BLOOM_FILTER_OPTIONS = {
    "parquet.bloom.filter.enabled#ein": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}

# A table is compacted once its pending changes reach this fraction of its size in bytes.
COMPACTION_THRESHOLD_RATIO = 0.1


class Warehouse:
    """Reads and writes the declared tables under ``root``.

    If ``base`` is given, tables inherit their contents from that warehouse, which is never modified.
    """

    def __init__(self, spark: SparkSession, root: str, base: Warehouse | None = None):
        self.spark = spark
        self.root = HadoopPath(spark, str(root))
        self._base = base

    def branch(self, root: str | None = None) -> Warehouse:
        """Create a zero-copy branch of this warehouse for trial runs."""
        return Warehouse(
            self.spark, root or new_scratch_path(self.spark, "warehouse"), base=self
        )

    def folders(self, table: Table) -> list[HadoopPath]:
        """List the table's active folders, oldest first, excluding superseded versions."""
        if self._base:
            folders = self._base.folders(table)
        else:
            input_path = self.root / f"{table.name}{_INPUT_TABLE_SUFFIX}"
            folders = [input_path] if input_path.exists() else []
        for version in list_committed_versions(self.root / table.name):
            folders = [version] if version.name.endswith(_FULL) else [*folders, version]
        return folders

    def read(self, table: Table) -> DataFrame:
        """Return the table with its derived columns, or an empty DataFrame if it doesn't exist.

        The result is a snapshot that is unaffected by later writes.
        """
        base_folders, delta_folders = _split_at_first_upsert(self.folders(table))
        base_df = self._scan(table, base_folders)
        if not delta_folders:
            return base_df
        changes = self._scan(
            table, delta_folders, version=row_source_version(table.name)
        )
        latest_changes = (
            _get_latest_per_key(changes, table) if len(delta_folders) > 1 else changes
        )
        unchanged = base_df.join(changes, list(table.key), "left_anti")
        return latest_changes.drop("version").unionByName(unchanged)

    def feed(self, table: Table) -> tuple[str, int]:
        """Return a glob for the table's active folders and future changes, and the start version.

        The glob also matches superseded changes, which have lower versions. Branches are unsupported.
        """
        if self._base:
            raise ValueError("A branch can't be followed; follow its base")
        snapshot_path = f"{table.name}{_INPUT_TABLE_SUFFIX}"
        version = 0
        for folder in self.folders(table):
            if folder.name.endswith(_FULL):
                snapshot_path = f"{table.name}/{folder.name}"
                version = version_number(folder)
        change_globs = (f"{table.name}/*-{mode}" for mode in (_APPEND, _UPSERT))
        return (
            self.root / f"{{{snapshot_path},{','.join(change_globs)}}}"
        ).path, version

    def greatest_id(self, table: Table, at_least: int = 0) -> int:
        """Return the maximum ``id``, floored at ``at_least``. Parquet statistics skip lower ids."""
        candidates = self._scan(table, self.folders(table)).filter(col("id") > at_least)
        max_row = candidates.select("id").orderBy(desc("id")).first()
        return max_row.id if max_row else at_least

    def replace(self, table: Table, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._commit(table, df, _FULL)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows, whose keys must be new. Existing rows are neither read nor rewritten."""
        self._commit(table, df, _APPEND)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._commit(table, df, _UPSERT if self.folders(table) else _APPEND)

    def compact(
        self, table: Table, min_share: float = COMPACTION_THRESHOLD_RATIO
    ) -> None:
        """Rewrite the table as one snapshot if pending changes reach ``min_share`` of its size.

        Pending upserts add a join to every read, while compaction rewrites the whole table. A
        fixed ratio keeps the write cost proportional to the amount of changed data.
        """
        base_folders, delta_folders = _split_at_first_upsert(self.folders(table))
        if delta_folders and _total_size(delta_folders) >= min_share * _total_size(
            base_folders
        ):
            self.replace(table, self.read(table))

    def _scan(
        self, table: Table, folders: list[HadoopPath], **extra_cols: Column
    ) -> DataFrame:
        added_cols = table.derived() | extra_cols
        flat_paths = [
            folder.path
            for folder in folders
            if _YEAR_PARTITIONED_LABEL not in folder.name
        ]
        partitioned_paths = [
            folder.path for folder in folders if _YEAR_PARTITIONED_LABEL in folder.name
        ]
        dfs = []
        if flat_paths:
            dfs.append(
                self.spark.read.schema(table.ddl)
                .parquet(*flat_paths)
                .withColumns(added_cols)
            )
        if partitioned_paths:
            # This option lets a single scan read year partitions from multiple versions.
            reader = self.spark.read.option("ignoreInvalidPartitionPaths", True)
            df = reader.schema(f"{table.ddl}, year smallint").parquet(
                *partitioned_paths
            )
            dfs.append(
                df.withColumns(added_cols | {table.year_column: col("year")}).drop(
                    "year"
                )
            )
        if not dfs:
            return (
                self.spark.createDataFrame([], table.ddl)
                .limit(0)
                .withColumns(added_cols)
            )
        return reduce(DataFrame.unionByName, dfs)

    def _commit(self, table: Table, df: DataFrame, mode: str) -> None:
        typed_df = df.selectExpr(
            *(f"CAST({name} AS {dtype})" for name, dtype in table.types.items())
        )
        typed_df = typed_df.withColumns(table.derived())
        partition_cols = []
        # Upserts stay small until they are compacted, so they aren't worth partitioning by year.
        if table.year_column and mode != _UPSERT:
            typed_df = typed_df.withColumn("year", col(table.year_column))
            partition_cols = ["year"]
            mode = f"{_YEAR_PARTITIONED_LABEL}-{mode}"
        if "ein" in table.columns:
            typed_df = typed_df.sortWithinPartitions(*partition_cols, "ein")
        inherited = self._base.folders(table) if self._base else []
        versions = (
            folder
            for folder in inherited
            if not folder.name.endswith(_INPUT_TABLE_SUFFIX)
        )
        max_inherited_version = max(map(version_number, versions), default=0)
        writer = typed_df.write.partitionBy(partition_cols).options(
            **_EIN_BLOOM_FILTER_OPTIONS
        )
        write_version(writer, self.root / table.name, mode, max_inherited_version)


def _get_latest_per_key(changes: DataFrame, table: Table) -> DataFrame:
    row_num = row_number().over(Window.partitionBy(*table.key).orderBy(desc("version")))
    return changes.withColumn("_age", row_num).filter("_age = 1").drop("_age")


def _split_at_first_upsert(
    folders: list[HadoopPath],
) -> tuple[list[HadoopPath], list[HadoopPath]]:
    for index, folder in enumerate(folders):
        if folder.name.endswith(_UPSERT):
            return folders[:index], folders[index:]
    return folders, []


def _total_size(folders: list[HadoopPath]) -> int:
    return sum(folder.size() for folder in folders)
