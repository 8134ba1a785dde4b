"""Load step 3: ingest people from zipped XML returns into the personnel table.

The load is insert-only and keeps the first record for each person, so an amended return can add
people but never updates existing rows.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.text import normalize_ein
from exemptlake.jobs.ledger import Run, report_rejections
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.merge import assign_ids, fold_arrivals
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL, RETURN_ARCHIVES, Table
from exemptlake.session import materialize, meanwhile, materialize_to_parquet
from exemptlake.sources.archives import (
    RECENT_ARCHIVES,
    SKIPPED_STATUSES,
    ArchiveScope,
    is_file_backed,
    count_by_year_and_suffix,
    select_archives,
    extract_archives,
    with_name_parts,
)
from exemptlake.sources.returns import parse_returns
from exemptlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

JOB_NAME = "03_personnel"

# Outcomes that indicate invalid input, as opposed to a valid return that is skipped.
MEMBER_ERRORS = ("damaged", "not_utf8", "malformed", "bad_number")

COUNT_COLUMNS = (
    "bad_archives",
    "members",
    "matched",
    "skipped",
    "errored",
    "attempted",
    "inserted",
)
ARCHIVE_LOADS = Table(
    "archive_loads",
    dict.fromkeys(("run_id", "archive_id", *COUNT_COLUMNS), "bigint"),
    key=("run_id", "archive_id"),
)

# Arrival order: archive year, suffix (parsed as base 36), archive, member, index in the return.
_ARRIVAL_ORDER_SQL = """concat(array(archive_year, bigint(conv(suffix, 36, 10))),
                     landing_order, array(archive_id, position, index))"""
_FIRST_ARRIVAL_ARCHIVE_SQL = "element_at(first_arrival, -3)"

ARCHIVES_PER_COMMIT = 2_000

ResumeOn = Literal["tax_year", "archive_year"] | None


def build_filer_index(
    organizations: DataFrame, filings: DataFrame, personnel: DataFrame
) -> DataFrame:
    """Build the lookup table for classifying returns, with one row per normalized organization EIN.

    ``loaded_years`` lists the years with personnel, and ``filing_ids`` maps each filing year to its
    minimum filing id. Both grow with the number of years, not the number of rows.
    """
    ein = normalize_ein("ein").alias("ein")
    loaded_years = (
        personnel.select("ein", "tax_prd_yr")
        .distinct()
        .groupBy(ein)
        .agg(collect_set("tax_prd_yr").alias("loaded_years"))
    )
    year_and_id = struct(col("tax_prd_yr").cast("int"), "id")
    filing_ids = (
        filings.groupBy("ein", "tax_prd_yr")
        .agg(F.min("id").alias("id"))
        .dropna()
        .groupBy("ein")
        .agg(map_from_entries(collect_list(year_and_id)).alias("filing_ids"))
    )
    targets = organizations.select(ein, lit(True).alias("is_target")).distinct()
    return targets.join(loaded_years, "ein", "left").join(filing_ids, "ein", "left")


def classify_returns(
    returns: DataFrame, filers: DataFrame, resume_on: ResumeOn = "tax_year"
) -> DataFrame:
    """Add each parsed return's ``outcome`` and, if that is ``loaded``, its ``filing_id``.

    A return counts as already loaded if its filer has personnel for the year in the ``resume_on``
    column. Pass None to disable this check, so that late amendments can still add people.
    """
    is_loaded = (
        array_contains("loaded_years", col(resume_on)) if resume_on else lit(False)
    )
    filing_id = try_element_at("filing_ids", "tax_year")
    outcome = (
        when(~col("well_formed"), "malformed")
        .when(col("is_target").isNull(), "not_target")
        .when(col("tax_year").isNull(), "no_year")
        .when(is_loaded, "already_loaded")
        .when(col("bad_number"), "bad_number")
        .when(size("people") == 0, "no_people")
        .when(filing_id.isNull(), "no_filing")
        .otherwise("loaded")
    )
    return (
        join_aggregated(returns, filers, ["ein"])
        .withColumn("outcome", outcome)
        .withColumn("filing_id", when(col("outcome") == "loaded", filing_id))
        .drop("is_target", "loaded_years", "filing_ids")
    )


def classify_archive_members(
    archives: DataFrame,
    filers: DataFrame,
    scope: ArchiveScope = RECENT_ARCHIVES,
    resume_on: ResumeOn = "tax_year",
) -> DataFrame:
    """Parse, classify and deduplicate the members of the archives in ``scope``.

    The result is expensive to recompute. Extraction and parsing run in the task that reads the
    archive, so only their output is shuffled. Members of archives that landed twice are
    deduplicated last, when few rows still have a ``people`` array.
    """
    outcome = when(col("status") == "ok", col("outcome")).otherwise(col("status"))
    people = when(col("outcome") == "loaded", col("people"))
    lineage_columns = (
        "archive_id",
        "archive_year",
        "suffix",
        "landing_order",
        "position",
    )
    return (
        classify_returns(
            parse_returns(extract_archives(archives, scope)), filers, resume_on
        )
        .withColumns({"outcome": outcome, "people": people})
        .select(*lineage_columns, "ein", "tax_year", "filing_id", "outcome", "people")
        .dropDuplicates(["archive_id", "position"])
    )


def extract_incoming_personnel(members: DataFrame) -> DataFrame:
    """Explode loaded ``members`` into personnel rows with arrival order, keeping duplicates."""
    return members.select("*", posexplode("people").alias("index", "person")).select(
        "filing_id",
        "ein",
        col("tax_year").cast("smallint").alias("tax_prd_yr"),
        "person.*",
        expr(_ARRIVAL_ORDER_SQL).alias("arrival"),
    )


def find_bad_members(members: DataFrame) -> DataFrame:
    """Return invalid, missing or oversized archives and members, each with its ``reason``."""
    is_bad = col("outcome").isin("bad_archive", *SKIPPED_STATUSES, *MEMBER_ERRORS)
    return members.filter(is_bad).withColumnRenamed("outcome", "reason")


def count_by_archive(members: DataFrame, inserted: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` for each opened archive in the classified ``members``."""
    inserted_archive_ids = inserted.selectExpr(
        f"{_FIRST_ARRIVAL_ARCHIVE_SQL} AS archive_id"
    )
    outcome = col("outcome")
    return (
        members.filter(~outcome.isin(*SKIPPED_STATUSES))
        .select("archive_id", "outcome", array_size("people").alias("people"))
        .unionByName(inserted_archive_ids, allowMissingColumns=True)
        .groupBy("archive_id")
        .agg(
            count_if(outcome == "bad_archive").alias("bad_archives"),
            count_if(outcome != "bad_archive").alias("members"),
            count_if(outcome == "loaded").alias("matched"),
            count_if(outcome.isin(*MEMBER_ERRORS)).alias("errored"),
            coalesce_zero(F.sum("people")).alias("attempted"),
            count_if(outcome.isNull()).alias("inserted"),
        )
        .withColumn("skipped", expr("members - matched - errored"))
        .select("archive_id", *COUNT_COLUMNS)
    )


def _sum_count_columns() -> list[Column]:
    return [coalesce_zero(F.sum(name)).alias(name) for name in COUNT_COLUMNS]


def archive_load_counts(
    archives: DataFrame, filers: DataFrame, scope: ArchiveScope = RECENT_ARCHIVES
) -> DataFrame:
    """Return dry-run load counts for each selected archive, plus a total row."""
    members = materialize(classify_archive_members(archives, filers, scope))
    incoming = extract_incoming_personnel(members).select(*PERSONNEL.unique, "arrival")
    counts = count_by_archive(members, fold_arrivals(incoming, PERSONNEL.unique))
    selected = (
        select_archives(archives, scope)
        .filter("verdict = 'selected'")
        .select("archive_id")
    )
    per_archive = materialize(
        selected.join(counts, "archive_id", "left").fillna(0, list(COUNT_COLUMNS))
    )
    total = per_archive.agg(*_sum_count_columns()).withColumn("level", lit("total"))
    return per_archive.select(lit("archive").alias("level"), "*").unionByName(
        total, True
    )


def insert_personnel(
    existing: DataFrame, incoming: DataFrame, max_id: int, now: datetime
) -> DataFrame:
    """Return the rows to insert: the first ``incoming`` record for each key not in ``existing``."""
    key = list(PERSONNEL.unique)
    new_rows = fold_arrivals(incoming, key).join(existing, key, "left_anti")
    return assign_ids(new_rows, max_id, key).withColumn("ingested_at", lit(now))


def _batch_suffixes(
    counts: dict[tuple[int, str], int], year: int, batch_size: int
) -> list[list[str]]:
    """Batch a year's suffixes in order, closing each batch at ``batch_size`` or more archives."""
    batches, remaining = [], 0
    for suffix in sorted(
        suffix for archive_year, suffix in counts if archive_year == year
    ):
        if remaining <= 0:
            batches.append([])
            remaining = batch_size
        batches[-1].append(suffix)
        remaining -= counts[year, suffix]
    return batches


def _commit(
    warehouse: Warehouse, run: Run, members: DataFrame, existing: DataFrame, max_id: int
) -> dict[str, int]:
    """Write rejections, personnel and counts for a batch of classified members; return totals."""
    rejection_metrics = Observation()
    load_metrics = Observation()
    rejections = find_bad_members(members).observe(
        rejection_metrics, count("*").alias("rejected")
    )
    with meanwhile(report_rejections, warehouse, RETURN_ARCHIVES, rejections):
        new_rows = insert_personnel(
            existing, extract_incoming_personnel(members), max_id, run.started_at
        )
        warehouse.append(PERSONNEL, new_rows)
    inserted = warehouse.read(PERSONNEL).filter(col("id") > max_id)
    counts = count_by_archive(members, inserted).withColumn("run_id", lit(run.id))
    warehouse.append(ARCHIVE_LOADS, counts.observe(load_metrics, *_sum_count_columns()))
    return load_metrics.get | rejection_metrics.get


def load_personnel_by_year(
    warehouse: Warehouse,
    archives: DataFrame,
    *,
    scope: ArchiveScope = RECENT_ARCHIVES,
    resume_on: ResumeOn = "tax_year",
    archives_per_commit: int = ARCHIVES_PER_COMMIT,
    now: datetime | None = None,
) -> Iterator[int]:
    """Load the archives in order, and yield each archive year once it is fully committed.

    Each commit batches whole suffixes from one year until it reaches ``archives_per_commit``.
    Returns are classified against a snapshot of the tables from the start of the run. An
    interrupted run keeps its committed batches and their counts, and the next run determines
    where to resume from the personnel table alone.
    """
    run = Run(warehouse, JOB_NAME, now, scope=scope, resume_on=resume_on)
    filers = build_filer_index(
        *map(warehouse.read, (ORGANIZATIONS, FILINGS, PERSONNEL))
    )
    # Read each archive only once: file-backed input per batch, table-backed input in one scan.
    if is_file_backed(archives):
        filers = materialize(filers)
        pending = with_name_parts(archives)
    else:
        classified = classify_archive_members(archives, filers, scope, resume_on)
        pending = materialize_to_parquet(
            classified.sortWithinPartitions("archive_year", "suffix")
        )
    max_id = warehouse.greatest_id(PERSONNEL)
    # When loaded tax years are skipped, rows from earlier runs can't conflict with incoming keys.
    may_conflict = col("id") > max_id if resume_on == "tax_year" else lit(True)
    archive_counts = count_by_year_and_suffix(archives, scope)
    totals = Counter()
    for year in sorted(set(scope.years)):
        for suffixes in _batch_suffixes(archive_counts, year, archives_per_commit):
            batch = pending.filter(
                (col("archive_year") == year) & col("suffix").isin(suffixes)
            )
            if is_file_backed(archives):
                batch = materialize(
                    classify_archive_members(batch, filers, scope, resume_on)
                )
            existing = warehouse.read(PERSONNEL).filter(may_conflict)
            totals.update(_commit(warehouse, run, batch, existing, max_id))
            max_id = warehouse.greatest_id(PERSONNEL, at_least=max_id)
            log.info(
                "Committed %d up to %s; so far: %s", year, suffixes[-1], dict(totals)
            )
        yield year
    run.close(totals["inserted"], totals["rejected"])


def load_personnel(
    warehouse: Warehouse,
    archives: DataFrame,
    *,
    scope: ArchiveScope = RECENT_ARCHIVES,
    resume_on: ResumeOn = "tax_year",
    archives_per_commit: int = ARCHIVES_PER_COMMIT,
    now: datetime | None = None,
) -> None:
    """Load all archives in ``scope``.

    Writes each archive's ``COUNT_COLUMNS`` to the ``archive_loads`` table, their totals to the log
    and the ledger, and invalid, missing or oversized input to ``rejections``.
    """
    options = {
        "scope": scope,
        "resume_on": resume_on,
        "archives_per_commit": archives_per_commit,
    }
    for year in load_personnel_by_year(warehouse, archives, now=now, **options):
        log.info("Committed the archives of %d", year)
