"""File exports for consumers outside Spark. Existing directories are never overwritten."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)

from exemptlake.sources.folders import HadoopPath

_LINE_TERMINATOR = "\r\n"
_MAX_CONCURRENT_RENAMES = 64


def _format_csv_field(column: str, sql_type: str) -> str:
    name = f"`{column}`"
    if sql_type == "boolean":
        field_sql = f"CASE {name} WHEN true THEN 'True' WHEN false THEN 'False' END"
    elif sql_type == "string":
        needs_quoting = " OR ".join(
            f"contains({name}, '{char}')" for char in (",", '"', r"\n", r"\r")
        )
        field_sql = f"""IF({needs_quoting}, concat('"', replace({name}, '"', '""'), '"'), {name})"""
    else:
        field_sql = f"CAST({name} AS string)"
    return f"coalesce({field_sql}, '')"


def write_csv(rows: DataFrame, path: str) -> int:
    """Write RFC 4180 CSV, one file with a header per partition, and return the row count.

    File names sort in row order. Null and '' are both written as empty fields, and booleans as
    ``True`` and ``False``. Lines are built with SQL expressions because Spark's CSV writer also
    rewrites line breaks inside values when the line separator is CRLF.
    """
    row_count = rows.count()
    header = lit(",".join(rows.columns))
    if row_count:
        line = expr(
            f"concat_ws(',', {', '.join(_format_csv_field(*field) for field in rows.dtypes)})"
        )
        # The low 33 bits of this ID are the row index within the partition.
        is_first_row = monotonically_increasing_id() % 2**33 == 0
        lines = rows.select(
            concat_ws(_LINE_TERMINATOR, when(is_first_row, header), line)
        )
    else:
        lines = rows.sparkSession.range(1, numPartitions=1).select(header)
    # The text writer only produces .txt files, so defer the _SUCCESS marker until they are renamed.
    writer = lines.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.text(path, lineSep=_LINE_TERMINATOR)
    output_dir = HadoopPath(rows.sparkSession, path)
    part_files = output_dir.glob("part-*.txt")
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                HadoopPath.rename,
                part_files,
                (f"{part.name[:-4]}.csv" for part in part_files),
            )
        )
    (output_dir / "_SUCCESS").claim()
    return row_count


def write_json(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, including null fields, and return a DataFrame over the written files."""
    rows.write.json(path, ignoreNullFields=False)
    return rows.sparkSession.read.schema(rows.schema).json(path)
