"""Command-line interface with one subcommand per job or report."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from exemptlake import schema
from exemptlake.jobs import (
    analyses,
    backfill,
    export,
    filings,
    integrity,
    personnel,
    rebuild,
)
from exemptlake.jobs.ledger import REJECTIONS
from exemptlake.jobs.organizations import ingest_organizations
from exemptlake.plans.catalog import QUERIES
from exemptlake.reports import profiles, search
from exemptlake.reports.filings import register_latest_filings, register_revenue_trend
from exemptlake.session import build_session, get_shuffle_partitions
from exemptlake.sources.archives import MEBIBYTE, ArchiveScope, read_archive_folder
from exemptlake.sources.exports import write_csv, write_json
from exemptlake.sources.warehouse import Warehouse
from exemptlake.streaming import loads, monitors, snapshots
from exemptlake.streaming.arrivals import (
    BYTES_PER_BATCH,
    read_table_stream,
    state_partitions,
)

# Maps each streaming job name to its start function and source tables.
_STREAMS = {
    "personnel": (loads.stream_personnel, [schema.RETURN_ARCHIVES]),
    "filing-upserts": (loads.stream_filing_upserts, [schema.ORG_DOCUMENTS]),
    "crawl-progress": (monitors.stream_crawl_progress, [schema.SEARCH_PAGES]),
    "fetch-health": (
        monitors.stream_fetch_health,
        [schema.SEARCH_PAGES, schema.ORG_DOCUMENTS],
    ),
    "match-returns": (
        snapshots.stream_match_returns,
        [schema.RETURN_FILES, schema.FILINGS],
    ),
    "latest-filings": (snapshots.stream_latest_filings, [schema.FILINGS]),
    "pay-alerts": (snapshots.stream_pay_alerts, [schema.PERSONNEL]),
}

_WRITERS = {
    "json": write_json,
    "csv": write_csv,
    "parquet": lambda df, path: df.write.parquet(path),
}


def _open_landing(warehouse: Warehouse, args: Namespace) -> Warehouse:
    landing = Warehouse(warehouse.spark, args.landing or args.warehouse)
    if not landing.root.exists():
        raise SystemExit(f"There is no folder {landing.root.path}")
    return landing


def _ingest(warehouse: Warehouse, args: Namespace) -> DataFrame | None:
    """Upsert organizations from landed search pages."""
    pages_df = _open_landing(warehouse, args).read(schema.SEARCH_PAGES)
    result = ingest_organizations(
        warehouse, pages_df, state=args.state, dry_run=args.dry_run
    )
    return result.state_counts


def _worklist(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the organizations whose documents have not been fetched yet."""
    table_dfs = map(warehouse.read, (schema.ORGANIZATIONS, schema.FILINGS))
    unenriched_df = filings.unenriched_orgs(
        *table_dfs, args.state, args.limit, args.force
    )
    return filings.number_worklist(unenriched_df).orderBy("position")


def _enrich(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert filings from landed organization documents."""
    docs_df = _open_landing(warehouse, args).read(schema.ORG_DOCUMENTS)
    filings.enrich_filings(
        warehouse, docs_df, state=args.state, limit=args.limit, force=args.force
    )


def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill the promoted filing columns from the stored raw JSON."""
    backfill.backfill_filing_fields(warehouse)


def _load_personnel(warehouse: Warehouse, args: Namespace) -> None:
    """Insert personnel records from zipped XML returns."""
    scope = ArchiveScope(args.years, args.suffixes, args.max_mib * MEBIBYTE)
    if args.zip_folder:
        archives_df = read_archive_folder(warehouse.spark, args.zip_folder, scope)
    else:
        archives_df = _open_landing(warehouse, args).read(schema.RETURN_ARCHIVES)
    resume_on = None if args.resume_on == "none" else args.resume_on
    personnel.load_personnel(
        warehouse,
        archives_df,
        scope=scope,
        resume_on=resume_on,
        archives_per_commit=args.commit_every,
    )


def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Run all load jobs sequentially and export the personnel report."""
    rebuild.rebuild_from_landing(warehouse, _open_landing(warehouse, args), args.path)


def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Export the personnel report as sorted CSV."""
    export.export_personnel_csv(warehouse, args.path, args.single_file)


def _publish(warehouse: Warehouse, args: Namespace) -> None:
    """Publish the filings partitioned by year."""
    export.publish_filings_by_year(
        warehouse.read(schema.FILINGS), args.path, args.years
    )


def _analyze(warehouse: Warehouse, args: Namespace) -> None:
    """Generate AI analyses for pending briefs."""
    analyses.write_ai_analyses(
        warehouse, pkgutil.resolve_name(args.analyst), tasks=args.tasks
    )


def _check(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Validate the stored tables against their constraints."""
    return integrity.check_constraints(warehouse).orderBy("table_name", "rule")


def _delete(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Delete organizations or filings, cascading to dependent rows."""
    return integrity.cascade_delete(
        warehouse, organizations=expr(args.organizations), filings=expr(args.filings)
    )


def _compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact the stored tables by merging pending upserts. Not safe with concurrent writers."""
    for table in (*schema.STORED_TABLES, REJECTIONS):
        warehouse.compact(table, min_share=0)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Run a streaming job that reads from landing or warehouse tables."""
    start, tables = _STREAMS[args.job]
    spark = warehouse.spark
    landing = _open_landing(warehouse, args)
    batch_bytes = args.batch_mib * MEBIBYTE
    inputs = (
        read_table_stream(
            warehouse if t in schema.STORED_TABLES else landing, t, batch_bytes
        )
        for t in tables
    )
    with state_partitions(
        spark, args.state_partitions or get_shuffle_partitions(spark)
    ):
        query = start(warehouse, *inputs, every=args.every)
    query.awaitTermination()


def _search(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Search organizations, sorted largest first."""
    filters = search.SearchFilters(
        args.state, args.ntee, args.year, args.text, args.rev_min, args.rev_max
    )
    table_dfs = map(warehouse.read, (schema.ORGANIZATIONS, schema.FILINGS))
    return search.search_organizations(*table_dfs, filters)


def _read_tables_for_eins(warehouse: Warehouse, eins: Sequence[str]) -> list[DataFrame]:
    table_dfs = map(
        warehouse.read, (schema.ORGANIZATIONS, schema.FILINGS, schema.PERSONNEL)
    )
    return [df.filter(col("ein").isin(*eins)) if eins else df for df in table_dfs]


def _profile(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build nested profiles for the given EINs, or for all organizations by default."""
    return profiles.organization_profiles(
        *_read_tables_for_eins(warehouse, args.eins), args.year
    )


def _brief(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Build text briefs for the given EINs, or for all organizations by default."""
    briefs_df = profiles.analyst_briefs(
        *_read_tables_for_eins(warehouse, args.eins), args.year
    )
    return briefs_df.select("ein", "active_year", "brief")


def _query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query without modifying the warehouse."""
    return QUERIES[args.name](warehouse.spark, warehouse.root.path)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables, v_latest_filings and v_revenue_trend."""
    for table in schema.STORED_TABLES:
        warehouse.read(table).createOrReplaceTempView(table.name)
    register_latest_filings(warehouse)
    register_revenue_trend(warehouse)
    return warehouse.spark.sql(args.statement)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="exemptlake", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    parser.add_argument(
        "--landing", help="folder of the landed tables; default: the warehouse"
    )
    parser.set_defaults(output=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, has_result: bool = False) -> ArgumentParser:
        name = handler.__name__.removeprefix("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if has_result:
            subparser.add_argument("--output", help="new folder for the whole result")
            subparser.add_argument("--format", choices=_WRITERS, default="json")
            subparser.add_argument(
                "--rows", type=int, default=60, help="rows to show otherwise"
            )
        return subparser

    subparser = command(_ingest, has_result=True)
    subparser.add_argument("--state", help="one state instead of all")
    subparser.add_argument(
        "--dry-run", action="store_true", help="count, and write only the ledger"
    )

    for subparser in (command(_worklist, has_result=True), command(_enrich)):
        subparser.add_argument("--state", help="one state instead of all")
        subparser.add_argument(
            "--limit", type=int, help="the first so many organizations by EIN"
        )
        subparser.add_argument(
            "--force", action="store_true", help="also those that have filings"
        )

    command(_backfill)

    subparser = command(_load_personnel)
    subparser.add_argument(
        "--zip-folder", help="read ZIP files here instead of the landed table"
    )
    subparser.add_argument("--years", type=int, nargs="+", default=ArchiveScope.years)
    subparser.add_argument("--suffixes", nargs="+", default=ArchiveScope.suffixes)
    subparser.add_argument(
        "--max-mib", type=int, default=ArchiveScope.max_bytes // MEBIBYTE
    )
    subparser.add_argument(
        "--commit-every", type=int, default=personnel.ARCHIVES_PER_COMMIT
    )
    subparser.add_argument(
        "--resume-on", choices=["tax_year", "archive_year", "none"], default="tax_year"
    )

    command(_rebuild).add_argument("path", help="new folder for the CSV files")

    subparser = command(_export)
    subparser.add_argument("path", help="new folder for the CSV files")
    subparser.add_argument(
        "--single-file", action="store_true", help="for small reports only"
    )

    subparser = command(_publish)
    subparser.add_argument("path", help="folder of the published releases")
    subparser.add_argument(
        "--years", type=int, nargs="+", help="replace only these years"
    )

    subparser = command(_analyze)
    subparser.add_argument("analyst", help="an Analyst, as module:name")
    subparser.add_argument("--tasks", type=int, help="calls under way at once")

    command(_check, has_result=True)

    subparser = command(_delete, has_result=True)
    subparser.add_argument("--organizations", default="false", help="SQL condition")
    subparser.add_argument("--filings", default="false", help="SQL condition")

    command(_compact)

    subparser = command(_stream)
    subparser.add_argument("job", choices=_STREAMS)
    subparser.add_argument(
        "--every", help="such as '5 minutes'; default: end when caught up"
    )
    subparser.add_argument("--batch-mib", type=int, default=BYTES_PER_BATCH // MEBIBYTE)
    subparser.add_argument(
        "--state-partitions", type=int, help="fixed at a stream's first start"
    )

    subparser = command(_search, has_result=True)
    subparser.add_argument("--state")
    subparser.add_argument("--ntee", help="sector letter")
    subparser.add_argument("--year", type=int, help="latest qualifying year")
    subparser.add_argument("--text", help="part of the name; %% and _ are wildcards")
    subparser.add_argument(
        "--rev-min", type=float, default=search.SearchFilters.rev_min
    )
    subparser.add_argument("--rev-max", type=float)

    for subparser in (
        command(_profile, has_result=True),
        command(_brief, has_result=True),
    ):
        subparser.add_argument("eins", nargs="*", metavar="ein")
        subparser.add_argument(
            "--year", type=int, help="default: each organization's latest"
        )

    subparser = command(_query, has_result=True)
    subparser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )

    command(_sql, has_result=True).add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand and show or write its result, if any."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("exemptlake").setLevel(logging.INFO)
    result_df = args.run(Warehouse(build_session(), args.warehouse), args)
    if result_df is None:
        return
    if args.output:
        _WRITERS[args.format](result_df, args.output)
    else:
        result_df.show(args.rows, truncate=False)
