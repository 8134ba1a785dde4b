"""Select ZIP archives of XML returns and extract their members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    instr,
    length,
    lit,
    nullif,
    regexp_extract,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from exemptlake.sources.folders import HadoopPath, create_file_stream_reader
from exemptlake.sources.unpacking import MEMBER_SCHEMA, unzip_batches

# IRS archive naming convention, e.g. 2024/2024_TEOS_XML_03A.zip.
_ARCHIVE_NAME_PATTERN = r"(?:\A|/)([0-9]{4})/\1_TEOS_XML_([0-9]{2}[A-Z])\.zip\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Order-preserving path encoding: seven bytes per bigint, then a terminator that sorts lowest.
_PATH_SORT_KEY_SQL = """array_append(
    transform(regexp_extract_all(hex(below_root), '.{1,14}', 0),
              digits -> bigint(conv(rpad(digits, 14, '0'), 16, 10))),
    -1L)"""

MEBIBYTE = 1024 * 1024
# Statuses of in-scope archives that can't be opened.
SKIPPED_STATUSES = ("missing", "too_large")


@dataclass(frozen=True)
class ArchiveScope:
    """Archives to load. Sizes are capped because a task holds one archive and member in memory."""

    years: Sequence[int] = (2023, 2024, 2025)
    suffixes: Sequence[str] = tuple(f"{number:02d}A" for number in range(1, 11))
    max_bytes: int = 400 * MEBIBYTE
    max_member_bytes: int = 256 * MEBIBYTE


RECENT_ARCHIVES = ArchiveScope()


def read_archive_folder(
    spark: SparkSession,
    folder: str,
    scope: ArchiveScope = RECENT_ARCHIVES,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read the ZIP files under ``folder`` into the schema of the archive landing table.

    Files over the size cap aren't read and get empty content. Files have no arrival sequence
    number, so ``landing_order`` follows the path relative to ``folder``, and ``archive_id`` is a
    hash of that path. Returns a streaming DataFrame if ``bytes_per_batch`` is set.
    """
    reader = (
        create_file_stream_reader(spark, bytes_per_batch)
        if bytes_per_batch
        else spark.read
    )
    # Filters on the metadata path are pushed down to the listing, before any file is opened.
    files = reader.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.zip",
    ).select("*", "_metadata.file_path")
    within_size_limit = col("length") <= scope.max_bytes
    root = f"{HadoopPath(spark, folder).uri_path().rstrip('/')}/"
    return (
        files.where(within_size_limit)
        .unionByName(files.where(~within_size_limit).withColumn("content", lit(b"")))
        .withColumn(
            "below_root", substr("file_path", instr("file_path", root) + len(root))
        )
        .selectExpr(
            "xxhash64(below_root) AS archive_id",
            "file_path",
            "length AS listed_bytes",
            "modificationTime AS landed_at",
            "content AS zip_bytes",
            f"{_PATH_SORT_KEY_SQL} AS landing_order",
        )
    )


def is_file_backed(archives: DataFrame) -> bool:
    """Return whether ``archives`` came from ``read_archive_folder``, which allows file pruning."""
    return "landing_order" in archives.columns


def with_name_parts(archives: DataFrame) -> DataFrame:
    """Add ``archive_year`` and ``suffix`` parsed from the path, or nulls if it doesn't match."""
    parts = (
        nullif(regexp_extract("file_path", _ARCHIVE_NAME_PATTERN, n), lit(""))
        for n in (1, 2)
    )
    return archives.withColumns(
        {"archive_year": next(parts).cast("int"), "suffix": next(parts)}
    )


def _is_in_scope(scope: ArchiveScope) -> Column:
    return col("archive_year").isin(*scope.years) & col("suffix").isin(*scope.suffixes)


def count_by_year_and_suffix(
    archives: DataFrame, scope: ArchiveScope
) -> dict[tuple[int, str], int]:
    """Count landed archives per year and suffix in ``scope``, without reading their content."""
    grouped = (
        with_name_parts(archives)
        .where(_is_in_scope(scope))
        .groupBy("archive_year", "suffix")
    )
    return {(year, suffix): count for year, suffix, count in grouped.count().collect()}


def _with_selection_status(archives: DataFrame, scope: ArchiveScope) -> DataFrame:
    status = (
        when(col("suffix").isNull(), "other_name")
        .when(~_is_in_scope(scope), "out_of_scope")
        .when(col("zip_bytes").isNull(), "missing")
        .when(col("size_bytes") > scope.max_bytes, "too_large")
        .otherwise("selected")
    )
    with_size = archives.withColumn(
        "size_bytes", coalesce("listed_bytes", length("zip_bytes"))
    )
    return with_name_parts(with_size).withColumn("verdict", status)


def select_archives(
    archives: DataFrame, scope: ArchiveScope = RECENT_ARCHIVES
) -> DataFrame:
    """Return one row per landed archive with its ``verdict``: ``selected`` or the skip reason."""
    return (
        _with_selection_status(archives, scope)
        .select(
            "archive_id", "file_path", "archive_year", "suffix", "size_bytes", "verdict"
        )
        .distinct()
    )


def extract_archives(
    archives: DataFrame, scope: ArchiveScope = RECENT_ARCHIVES
) -> DataFrame:
    """Extract the members of each archive in ``scope`` within the task that reads it.

    This avoids shuffling archives, but duplicate archives produce duplicate members. An archive
    that can't be opened produces one row at position 0, with status ``bad_archive`` or one of
    ``SKIPPED_STATUSES``.
    """
    is_selected = col("verdict") == "selected"
    order = (
        col("landing_order")
        if is_file_backed(archives)
        else array().cast("array<bigint>")
    )
    in_scope = (
        _with_selection_status(archives, scope)
        .where(_is_in_scope(scope))
        .withColumns(
            {"landing_order": order, "zip_bytes": when(is_selected, col("zip_bytes"))}
        )
        .select(
            "archive_id",
            "archive_year",
            "suffix",
            "landing_order",
            "verdict",
            "zip_bytes",
        )
    )
    schema = StructType(
        [*in_scope.drop("zip_bytes").schema, *from_arrow_schema(MEMBER_SCHEMA)]
    )
    members = in_scope.mapInArrow(
        partial(unzip_batches, max_bytes=scope.max_member_bytes), schema
    )
    status = when(is_selected, col("status")).otherwise(col("verdict"))
    return members.withColumn("status", status).drop("verdict")


def scan_zip_members(
    archives: DataFrame, scope: ArchiveScope = RECENT_ARCHIVES
) -> DataFrame:
    """Return one row per member of each selected archive, with its text if ``status`` is ``ok``.

    Other members are ``not_utf8``, or ``damaged`` if they are oversized or fail to extract.
    An archive with an unreadable central directory produces one ``bad_archive`` row at position 0.
    """
    return (
        extract_archives(archives, scope)
        .where(~col("status").isin(*SKIPPED_STATUSES))
        .select("archive_id", *MEMBER_SCHEMA.names)
        .distinct()
    )
