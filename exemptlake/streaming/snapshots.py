"""Derived tables that are maintained incrementally and tolerate out-of-order input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct
from pyspark.sql.streaming import StreamingQuery

from exemptlake.functions.columns import coalesce_zero
from exemptlake.functions.finance import is_plausible
from exemptlake.functions.pay import change_direction, comp_change, is_big_change
from exemptlake.operators.joins import join_aggregated, prefilter_by_batch_keys
from exemptlake.operators.ordering import OrderedGroups
from exemptlake.reports.personnel import CAREER_ORDER, PERSON_KEY, with_total_pay
from exemptlake.schema import ORGANIZATIONS, Table
from exemptlake.session import materialize
from exemptlake.sources.returns import parse_returns
from exemptlake.sources.warehouse import Warehouse
from exemptlake.streaming.arrivals import start_stream

LATEST_FILINGS = Table(
    "latest_filing_snapshot",
    {
        "ein": "string",
        "name": "string",
        "state": "string",
        "filing_id": "bigint",
        "tax_prd_yr": "smallint",
        "totrevenue": "bigint",
        "margin_pct": "decimal(27,2)",
    },
    key=("ein",),
)

_FILER_YEAR_COLUMNS = {"ein": "string", "tax_year": "int"}
SEEN_FILINGS = Table(
    "seen_filings", {"filing_id": "bigint", **_FILER_YEAR_COLUMNS}, key=("filing_id",)
)
RETURN_MATCHES = Table(
    "return_matches",
    {
        "file_id": "bigint",
        **_FILER_YEAR_COLUMNS,
        "candidates": "int",
        "filing_id": "bigint",
    },
    key=("file_id",),
)

_PAY_RECORD_COLUMNS = {
    "personnel_id": "bigint",
    "ein": "string",
    "tax_prd_yr": "smallint",
    "person_name": "string",
    "total_comp": "bigint",
}
PAY_HISTORY = Table(
    "pay_history",
    {**_PAY_RECORD_COLUMNS, "title": "string", "version": "int"},
    key=("personnel_id", "version"),
)
PAY_ALERTS = Table(
    "pay_alerts",
    {
        **_PAY_RECORD_COLUMNS,
        "prior_yr_total_comp": "bigint",
        "comp_change_pct": "decimal(27,2)",
        "direction": "string",
        "status": "string",
    },
    key=("personnel_id",),
)


def stream_latest_filings(
    warehouse: Warehouse, filings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_filing_snapshot``: each existing organization's latest plausible filing.

    An updated filing replaces its earlier version only if it is still plausible.
    """
    latest_filing = F.max(
        struct("tax_prd_yr", "tax_prd", "id", "version", "totrevenue", "margin_pct")
    )
    latest_df = (
        filings.filter(is_plausible()).groupBy("ein").agg(latest_filing.alias("filing"))
    )

    def write_batch(batch: DataFrame) -> None:
        changes = (
            materialize(batch)
            .select("ein", "filing.*")
            .withColumnRenamed("id", "filing_id")
        )
        organizations = prefilter_by_batch_keys(
            warehouse.read(ORGANIZATIONS), changes, ["ein"], only_if_cheap=True
        )
        warehouse.upsert(LATEST_FILINGS, organizations.join(changes, "ein"))

    return start_stream(
        warehouse, "latest_filings", latest_df, write_batch, [LATEST_FILINGS], every
    )


def stream_match_returns(
    warehouse: Warehouse,
    return_files: DataFrame,
    filings: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``return_matches``: each return with the lowest filing id for its EIN and tax year.

    A return that arrives before any matching filing is written with zero ``candidates`` and is
    updated when one arrives. Unmatched returns never expire.
    """
    join_key = list(_FILER_YEAR_COLUMNS)
    returns = parse_returns(
        return_files.select("file_id", "xml_text"), with_people=False
    )
    filing_keys = filings.selectExpr(
        "id AS filing_id", "ein", "int(tax_prd_yr) AS tax_year"
    )
    incoming = (
        returns.select("file_id", *join_key)
        .unionByName(filing_keys, True)
        .dropna(subset=join_key)
    )

    def write_batch(batch: DataFrame) -> None:
        batch = materialize(batch.distinct())
        warehouse.upsert(SEEN_FILINGS, batch.filter("filing_id IS NOT NULL"))
        candidates = (
            prefilter_by_batch_keys(warehouse.read(SEEN_FILINGS), batch, join_key)
            .groupBy(*join_key)
            .agg(count("*").alias("candidates"), F.min("filing_id").alias("filing_id"))
        )
        affected = (
            prefilter_by_batch_keys(warehouse.read(RETURN_MATCHES), batch, join_key)
            .unionByName(batch.filter("file_id IS NOT NULL"), True)
            .groupBy("file_id", *join_key)
            .agg(F.max("candidates").alias("written"))
        )
        matches = join_aggregated(affected, candidates, join_key).withColumn(
            "candidates", coalesce_zero("candidates")
        )
        warehouse.upsert(
            RETURN_MATCHES, matches.filter("candidates IS DISTINCT FROM written")
        )

    tables = [SEEN_FILINGS, RETURN_MATCHES]
    return start_stream(
        warehouse, "match_returns", incoming, write_batch, tables, every
    )


def get_active_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the pay alerts that haven't been withdrawn."""
    return warehouse.read(PAY_ALERTS).filter("status <> 'withdrawn'").drop("status")


def stream_pay_alerts(
    warehouse: Warehouse, personnel: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain ``pay_alerts``: records whose pay changed by over 20% from the person's prior record.

    A late-arriving row can become another's predecessor, so each micro-batch re-evaluates the full
    history of the affected people. Only changes are written, with a ``status`` of ``raised``,
    ``corrected`` or ``withdrawn``. History is stored in a table because one state entry per
    person could grow without bound.
    """

    def write_batch(batch: DataFrame) -> None:
        batch = materialize(batch)
        history = prefilter_by_batch_keys(
            warehouse.read(PAY_HISTORY), batch, PERSON_KEY
        )
        evaluated = materialize(
            _evaluate_pay_records(history, batch).filter("is_new OR is_due")
        )
        warehouse.append(PAY_HISTORY, evaluated.filter("is_new"))
        active_alerts = prefilter_by_batch_keys(
            get_active_alerts(warehouse), batch, PERSON_KEY
        )
        warehouse.upsert(
            PAY_ALERTS, _diff_alerts(active_alerts, evaluated.filter("is_due"))
        )

    pay_records = with_total_pay(personnel).select(*PAY_HISTORY.columns)
    return start_stream(
        warehouse, "pay_alerts", pay_records, write_batch, [PAY_ALERTS], every
    )


def _evaluate_pay_records(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate pay records and add the pay change, ``is_new`` and the alert flag ``is_due``.

    Duplicates and older versions of a record sort right after its latest version, so the pass that
    looks up previous pay also identifies them.
    """
    pay_records = history.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    by_person = OrderedGroups.of(
        pay_records, PERSON_KEY, [*CAREER_ORDER, "-version", "is_new"]
    )
    return (
        by_person.previous(struct("personnel_id", "total_comp"), "before")
        .rows.filter("before.personnel_id IS DISTINCT FROM personnel_id")
        .withColumn("prior_yr_total_comp", col("before.total_comp"))
        .withColumns(comp_change("total_comp", "prior_yr_total_comp"))
        .withColumn("direction", change_direction("comp_change_dollars"))
        .withColumn("is_due", is_big_change("comp_change_pct"))
        .drop("before", "comp_change_dollars")
    )


def _diff_alerts(active_alerts: DataFrame, expected_alerts: DataFrame) -> DataFrame:
    old, new = (
        alerts.select("personnel_id", struct(*active_alerts.columns).alias(name))
        for alerts, name in ((active_alerts, "old"), (expected_alerts, "new"))
    )
    return (
        old.join(new, "personnel_id", "full")
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "coalesce(new, old) AS alert",
            """CASE WHEN old IS NULL THEN 'raised' WHEN new IS NULL THEN 'withdrawn'
                    ELSE 'corrected' END AS status""",
        )
        .select("alert.*", "status")
    )
