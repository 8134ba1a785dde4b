"""Constraint checks and cascading deletes, which file-based tables don't provide natively."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, explode, lit, when

from exemptlake.operators.joins import broadcast_if_few
from exemptlake.schema import (
    AI_ANALYSES,
    FILINGS,
    ORGANIZATIONS,
    PERSONNEL,
    STORED_TABLES,
    Table,
)
from exemptlake.session import materialize
from exemptlake.sources.warehouse import Warehouse

RULES = ("not_null", "length", "primary_key", "unique", "foreign_key")

# Results of the latest audit: one row per violating row and rule.
VIOLATIONS = Table(
    "constraint_violations",
    {"table_name": "string", "rule": "string", "row_key": "string"},
    key=("table_name", "rule", "row_key"),
)


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows with a duplicate key. Keys containing a null never count as duplicates."""
    duplicates = materialize(
        df.select(*key).dropna().groupBy(*key).count().filter("count > 1")
    )
    # Skip the second table scan when there are no duplicates.
    return (
        df.limit(0)
        if duplicates.isEmpty()
        else df.join(duplicates, list(key), "left_semi")
    )


def find_violations(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return the key of each row in ``table`` that violates a constraint, once per rule."""
    df = warehouse.read(table)
    too_long = [
        f"length({name}) > {limit}" for name, limit in table.max_lengths.items()
    ]
    is_null = [f"{name} IS NULL" for name in table.required]
    violations_by_rule = {
        "not_null": df.filter(" OR ".join(is_null) or "false"),
        "length": df.filter(" OR ".join(too_long) or "false"),
        "primary_key": _find_duplicate_keys(df, table.key),
    }
    if table.unique:
        violations_by_rule["unique"] = _find_duplicate_keys(df, table.unique)
    if table.foreign_key:
        column, parent = table.foreign_key
        parent_keys = warehouse.read(parent).select(*parent.key).toDF(column)
        violations_by_rule["foreign_key"] = df.dropna(subset=column).join(
            parent_keys, column, "left_anti"
        )
    row_key = concat_ws(",", *table.key)
    return _union_all(
        [
            violations.select(lit(table.name), lit(rule), row_key).toDF(
                *VIOLATIONS.columns
            )
            for rule, violations in violations_by_rule.items()
        ]
    )


def check_constraints(
    warehouse: Warehouse, tables: Sequence[Table] = STORED_TABLES
) -> DataFrame:
    """Audit ``tables``, overwrite ``constraint_violations`` and return counts by table and rule."""
    warehouse.replace(
        VIOLATIONS, _union_all([find_violations(warehouse, table) for table in tables])
    )
    row_counts = [
        warehouse.read(table).select(
            lit(table.name).alias("table_name"), count("*").alias("n")
        )
        for table in tables
    ]
    checks = _union_all(row_counts).select(
        "table_name", explode(lit(list(RULES))).alias("rule"), col("n").alias("checked")
    )
    grouped_violations = warehouse.read(VIOLATIONS).groupBy("table_name", "rule")
    violation_counts = grouped_violations.agg(count("*").alias("violations"))
    return checks.join(violation_counts, ["table_name", "rule"], "left").fillna(0)


def cascade_delete(
    warehouse: Warehouse,
    *,
    organizations: Column | None = None,
    filings: Column | None = None,
) -> DataFrame:
    """Delete the organizations and filings that match the conditions, and their dependent rows.

    Deletes cascade from organizations to filings, and from filings to personnel and analyses. Child
    tables are written first, so an interrupted run leaves no orphans and a rerun completes the
    delete. Returns the deleted rows, each with its ``cause``: ``direct`` or ``cascade``.
    """
    org_filter, filing_filter = (
        lit(False) if condition is None else condition.eqNullSafe(True)
        for condition in (organizations, filings)
    )
    all_organizations = warehouse.read(ORGANIZATIONS)
    all_filings = warehouse.read(FILINGS)
    deleted_orgs = all_organizations.filter(org_filter).select(
        "ein", lit("direct").alias("cause")
    )
    cause = when(filing_filter, "direct").when(col("cause").isNotNull(), "cascade")
    deleted_filings = materialize(
        all_filings.join(deleted_orgs, "ein", "left")
        .select("id", "ein", cause.alias("cause"))
        .filter("cause IS NOT NULL")
    )
    deleted_filing_ids = broadcast_if_few(
        deleted_filings.selectExpr("id AS filing_id"), deleted_filings.count()
    )

    deleted = {
        ORGANIZATIONS: deleted_orgs.withColumn("id", lit(None).cast("bigint")),
        FILINGS: deleted_filings,
    }
    for table in (PERSONNEL, AI_ANALYSES):
        children = warehouse.read(table)
        warehouse.replace(
            table, children.join(deleted_filing_ids, "filing_id", "left_anti")
        )
        deleted_children = children.join(deleted_filing_ids, "filing_id", "left_semi")
        deleted[table] = deleted_children.withColumn("cause", lit("cascade"))
    warehouse.replace(
        FILINGS,
        all_filings.filter(~filing_filter).join(deleted_orgs, "ein", "left_anti"),
    )
    warehouse.replace(ORGANIZATIONS, all_organizations.filter(~org_filter))
    return _union_all(
        [
            df.select(lit(table.name).alias("table_name"), "id", "ein", "cause")
            for table, df in deleted.items()
        ]
    )
