"""Path utilities and versioned directories on Hadoop-compatible file systems."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader

_VERSION_DIGITS = 8
_VERSION_GLOB = "[0-9]" * _VERSION_DIGITS + "-*"


@dataclass(frozen=True)
class HadoopPath:
    """A path accessed through the session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> HadoopPath:
        """The parent directory."""
        return HadoopPath(self.spark, self.path.rstrip("/").rpartition("/")[0])

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri_path(self) -> str:
        """Return the absolute, URI-encoded path without scheme or host."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().getRawPath()

    def claim(self) -> bool:
        """Atomically create an empty file if absent. Only one concurrent caller gets True."""
        file_system, path = self._resolve()
        file_system.mkdirs(path.getParent())
        uri = file_system.makeQualified(path).toUri()
        if uri.getScheme() == "file":
            # Check-and-create is not atomic on Hadoop's local file system.
            return getattr(self.spark._jvm, "java.io.File")(
                uri.getPath()
            ).createNewFile()
        try:
            file_system.create(path, False).close()
        except Py4JJavaError:
            if self.exists():
                return False
            raise
        return True

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def rename(self, name: str) -> None:
        """Rename this file or directory within its parent directory."""
        file_system, path = self._resolve()
        if not file_system.rename(path, (self.parent / name)._resolve()[1]):
            raise OSError(f"Could not rename {self.path} to {name}")

    def remove(self) -> None:
        """Recursively delete this directory. Intended for scratch data the caller created."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def glob(self, pattern: str) -> list[HadoopPath]:
        """Return the sorted paths under this directory that match ``pattern``."""
        file_system, path = (self / pattern)._resolve()
        matches = (
            status.getPath().toString() for status in file_system.globStatus(path) or ()
        )
        return [HadoopPath(self.spark, match) for match in sorted(matches)]


def create_file_stream_reader(
    spark: SparkSession, bytes_per_batch: int
) -> DataStreamReader:
    """Create a file stream reader that includes week-old files, which Spark skips by default."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    )


def allocate_sequence_number(marker_dir: HadoopPath, after: int) -> int:
    """Atomically reserve the lowest unallocated number above ``after`` in ``marker_dir``."""
    return next(
        number for number in count(after + 1) if (marker_dir / str(number)).claim()
    )


def version_number(version: HadoopPath) -> int:
    """Parse the numeric prefix of a version directory's name."""
    return int(version.name[:_VERSION_DIGITS])


def row_source_version(parent_name: str) -> Column:
    """Extract the version number from a row's source file path, or 0 if it is unversioned."""
    version_pattern = (
        rf"/{parent_name}/([0-9]{{{_VERSION_DIGITS}}})-[^/]+/(?:[^/]+=[^/]+/)?[^/]+$"
    )
    number = regexp_extract("_metadata.file_path", version_pattern, 1)
    return coalesce(number.try_cast("int"), lit(0))


def list_committed_versions(folder: HadoopPath) -> list[HadoopPath]:
    """List the version directories that have a ``_SUCCESS`` marker, oldest first."""
    return [marker.parent for marker in folder.glob(f"{_VERSION_GLOB}/_SUCCESS")]


def write_version(
    writer: DataFrameWriter, folder: HadoopPath, label: str, after: int = 0
) -> HadoopPath:
    """Write Parquet to a new version directory, numbered above existing versions and ``after``.

    Spark writes the ``_SUCCESS`` marker last, so a version becomes visible atomically. A failed
    write leaves an uncommitted directory whose number is never reused. Concurrent writers get
    distinct version numbers.
    """
    latest = max([after, *map(version_number, folder.glob(_VERSION_GLOB))])
    number = allocate_sequence_number(folder / "_versions", latest)
    version = folder / f"{number:0{_VERSION_DIGITS}d}-{label}"
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        version.path
    )
    return version
