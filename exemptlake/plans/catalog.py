"""Registry of predefined queries and the reference SQL for their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from exemptlake.plans import analytics, landing, loads, models, reports, streams

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (landing, loads, reports, analytics, models, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def expected_sql(name: str) -> str | None:
    """Return the reference DuckDB SQL for ``name``, or None if there is none.

    Statements are stored in the ``sql`` directory and read from views named after the tables. They
    favour readability over scalability, and the tests validate the queries against them. An
    ``{{other}}`` placeholder expands to the statement of that name as a subquery.
    """
    sql_file = files(__package__) / "sql" / f"{name}.sql"
    if not sql_file.is_file():
        return None
    statement = sql_file.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", statement
    )
