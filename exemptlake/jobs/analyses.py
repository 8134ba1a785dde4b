"""Generate a model analysis of each organization's brief and store the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when

from exemptlake.functions.finance import is_plausible
from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.functions.json_values import variant_struct_type
from exemptlake.jobs.ledger import Run, RunTotals
from exemptlake.models.analysts import AnalysisModel
from exemptlake.operators.merge import assign_ids
from exemptlake.reports.profiles import BRIEF_TEMPLATE, active_filings, analyst_briefs
from exemptlake.schema import AI_ANALYSES, FILINGS, ORGANIZATIONS, PERSONNEL
from exemptlake.session import materialize, get_shuffle_partitions
from exemptlake.sources.warehouse import Warehouse

JOB_NAME = "04_analyses"

PROMPT_TEMPLATE = (
    BRIEF_TEMPLATE + "\nAnswer with one JSON object: insights (an array of sentences), "
    "outlook (one sentence) and flags (an array of short snake_case warnings)."
)


def get_pending_briefs(
    warehouse: Warehouse, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Return briefs for organizations whose latest filing has a missing or stale analysis.

    An analysis is stale if it predates the filing's ingestion. As in ``latest_filings``, an
    implausible filing falls back to an older plausible one, if any. ``id`` identifies the analysis
    to replace, or is null if there is none.
    """
    organizations, filings, personnel, analyses = map(
        warehouse.read, (ORGANIZATIONS, FILINGS, PERSONNEL, AI_ANALYSES)
    )
    period = struct("tax_prd_yr", "tax_prd")
    last_plausible = F.max(when(is_plausible(), period)).over(Window.partitionBy("ein"))
    filings = filings.withColumn("is_later", period > last_plausible).filter(
        "is_later IS NOT TRUE"
    )
    existing_analyses = analyses.groupBy("filing_id").agg(
        F.max("id").alias("id"), F.max("analyzed_at").alias("analyzed_at")
    )
    pending = (
        active_filings(organizations, filings)
        .selectExpr("id AS filing_id", "ein", "tax_prd_yr", "ingested_at")
        .join(existing_analyses, "filing_id", "left")
        .filter("id IS NULL OR analyzed_at < ingested_at")
    )
    briefs = analyst_briefs(organizations, filings, personnel, template=template)
    return pending.join(briefs, "ein").select(
        "id", "filing_id", "ein", "tax_prd_yr", "brief"
    )


def write_ai_analyses(
    warehouse: Warehouse,
    analysis_model: AnalysisModel,
    *,
    template: str = PROMPT_TEMPLATE,
    tasks: int | None = None,
    now: datetime | None = None,
) -> RunTotals:
    """Send pending briefs to ``analysis_model`` and upsert at most one analysis per filing.

    ``tasks`` limits the number of concurrent calls. Calls cost money, so responses are materialized
    before further processing. A brief whose call fails stays pending for the next run. If a
    response isn't the expected JSON, it is stored only as ``raw_response``.
    """
    run = Run(warehouse, JOB_NAME, now, model=analysis_model.model)
    tasks = tasks or get_shuffle_partitions(warehouse.spark)
    briefs = get_pending_briefs(warehouse, template).repartition(tasks, "filing_id")
    responses = materialize(analysis_model.assess(briefs))
    succeeded = responses.filter("raw_response IS NOT NULL")
    schema = variant_struct_type(["insights", "outlook", "flags"])
    analyses = with_parsed_json(
        succeeded, "answer", "raw_response", as_type=schema
    ).withColumns(
        {
            "model": lit(analysis_model.model),
            "insights": to_json("answer.insights"),
            "outlook": col("answer.outlook").cast("string"),
            "flags": to_json("answer.flags"),
            "analyzed_at": lit(run.started_at),
        }
    )
    max_id = warehouse.greatest_id(AI_ANALYSES)
    warehouse.upsert(AI_ANALYSES, assign_ids(analyses, max_id, ["filing_id"]))
    warehouse.compact(AI_ANALYSES)
    requested, written = responses.agg(count("*"), count("raw_response")).first()
    return run.close(written, requested - written)
