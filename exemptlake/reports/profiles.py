"""Organization profile reports, built for all organizations in one batch.

Each profile has an *active year*: the requested year, defaulting to the latest year with a
filing. To profile a subset of organizations, filter the input tables by ``ein`` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    max_by,
    named_struct,
    nullif,
    sort_array,
    struct,
    when,
)

from exemptlake.functions.columns import ColumnOrName, coalesce_empty, coalesce_zero
from exemptlake.functions.display import (
    MISSING_PLACEHOLDER,
    format_count,
    format_currency,
    format_percent,
)
from exemptlake.functions.pay import comp_change_flags, total_comp
from exemptlake.operators.joins import join_aggregated
from exemptlake.operators.ordering import first_per_group, top_k_per_group
from exemptlake.reports.filings import (
    FILING_METRIC_COLUMNS,
    LATEST_FIRST_ORDER,
    filing_history,
)
from exemptlake.reports.organizations import IDENTITY_COLUMNS, select_identity_columns
from exemptlake.reports.personnel import (
    PAY_RANK_ORDER,
    PAY_COLUMNS,
    ROLE_COLUMNS,
    ROSTER_KEY,
    TOP_PAID_LIMIT,
    with_pay_changes,
    with_roster_position,
    with_total_pay,
)
from exemptlake.session import materialize

ROSTER_PAGE_SIZE = 500

BRIEF_TEMPLATE = """\
Briefing on {identity}

Finances by year:
{finances}

Best-paid people:
{people}

Say how sound the finances are, what stands out in the pay, what deserves a closer look, \
and where the organization seems to be heading."""


def _collect_ordered(value: ColumnOrName, descending: bool = False) -> Column:
    """Collect values into an array sorted by ``position``. Group size must be bounded."""
    entries = collect_list(named_struct(lit("at"), "position", lit("value"), value))
    return sort_array(entries, asc=not descending)["value"]


def active_filings(
    organizations: DataFrame, filings: DataFrame, year: int | None = None
) -> DataFrame:
    """Return each stored organization's ``active_year`` and its latest filing for that year.

    If the requested year has no filing, fall back to the latest without changing ``active_year``.
    """
    active_year = lit(year).cast("smallint") if year else col("tax_prd_yr")
    candidates = filings.withColumns(
        {"active_year": active_year, "in_year": col("tax_prd_yr") == active_year}
    )
    active_df = first_per_group(
        candidates, ["ein"], ["-in_year", *LATEST_FIRST_ORDER]
    ).drop("in_year")
    return active_df.join(organizations, "ein", "left_semi")


def _get_active_personnel(
    personnel: DataFrame, active_df: DataFrame, bundled: bool = False
) -> DataFrame:
    """Return each EIN's active-year personnel, with pay changes computed over the full history.

    ``bundled`` avoids a shuffle of all personnel but runs one task per shuffle partition regardless
    of row count, so it is unsuitable for reports that are also run for a single EIN.
    """
    active_years = active_df.select("ein", "active_year").toDF(*ROSTER_KEY)
    pay_records = with_total_pay(personnel)
    if bundled:
        return with_pay_changes(pay_records, then_join=active_years, on=ROSTER_KEY)
    return with_pay_changes(pay_records).join(
        active_years, list(ROSTER_KEY), "left_semi"
    )


def _build_active_rosters(
    personnel: DataFrame, active_df: DataFrame, bundled: bool = False
) -> DataFrame:
    active_personnel = _get_active_personnel(personnel, active_df, bundled).select(
        "personnel_id", *ROSTER_KEY, *ROLE_COLUMNS, *PAY_COLUMNS
    )
    return with_roster_position(materialize(active_personnel))


def organization_profiles(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    year: int | None = None,
    page_size: int = ROSTER_PAGE_SIZE,
) -> DataFrame:
    """Build a nested profile per organization: identity, all filings, active filing and roster.

    Roster size is unbounded, so rosters are paginated with up to ``page_size`` people per row.
    Nearly every organization fits on a single page.
    """
    active_df = materialize(
        active_filings(organizations, filings, year).select("ein", "id", "active_year")
    )
    filing_struct = struct(
        "filing_id", *FILING_METRIC_COLUMNS, "total_officer_comp_filing"
    )
    active_filing = F.filter(
        "filings", lambda filing: filing["filing_id"] == col("id")
    )[0]
    profile_headers = (
        filing_history(filings)
        .groupBy("ein")
        .agg(_collect_ordered(filing_struct).alias("filings"))
        .join(active_df, "ein")
        .join(select_identity_columns(organizations), "ein")
        .withColumns({"org": struct(*IDENTITY_COLUMNS), "active_filing": active_filing})
    )
    page_number = ceil(col("position") / page_size).cast("int").alias("roster_page")
    roster_pages = (
        _build_active_rosters(personnel, active_df)
        .groupBy("ein", page_number)
        .agg(_collect_ordered(struct(*ROLE_COLUMNS, *PAY_COLUMNS)).alias("personnel"))
        .join(
            active_df.selectExpr("ein", "1 AS roster_page"),
            ["ein", "roster_page"],
            "full",
        )
        .withColumn("personnel", coalesce("personnel", array()))
    )
    return join_aggregated(roster_pages, profile_headers, ["ein"]).select(
        "ein",
        "roster_page",
        "org",
        "filings",
        "active_year",
        "active_filing",
        "personnel",
    )


def answer_profile_requests(
    requests: DataFrame,
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
) -> DataFrame:
    """Resolve each request for an EIN and an optional year to its active filing and roster totals.

    Lookups are deduplicated by EIN and year, so repeated requests are computed only once.
    """
    request_keys = requests.select(
        "request_id", "ein", coalesce_zero("tax_year").alias("asked_year")
    )
    yearly_stats = filings.groupBy(*ROSTER_KEY).agg(
        max_by("id", "tax_prd").alias("year_filing_id"), count("*").alias("in_year")
    )
    filer_stats = (
        yearly_stats.groupBy("ein")
        .agg(
            F.max("tax_prd_yr").alias("latest_year"),
            max_by("year_filing_id", "tax_prd_yr").alias("latest_filing_id"),
            F.sum("in_year").alias("filings"),
        )
        .join(organizations, "ein", "left_semi")
    )
    roster_totals = personnel.groupBy(*ROSTER_KEY).agg(
        count("*").alias("people"), F.sum(total_comp()).alias("total_comp")
    )
    results = (
        request_keys.select("ein", "asked_year")
        .distinct()
        .join(filer_stats, "ein")
        .withColumn("tax_prd_yr", coalesce(nullif("asked_year", lit(0)), "latest_year"))
        .join(yearly_stats, list(ROSTER_KEY), "left")
        .join(roster_totals, list(ROSTER_KEY), "left")
        .select(
            "ein",
            "asked_year",
            col("tax_prd_yr").alias("active_year"),
            coalesce("year_filing_id", "latest_filing_id").alias("active_filing_id"),
            "filings",
            coalesce_zero("people").alias("people"),
            coalesce_zero("total_comp").alias("total_comp"),
        )
    )
    result_columns = results.drop("ein", "asked_year").columns
    return join_aggregated(
        request_keys.distinct(), results, ["ein", "asked_year"]
    ).select(
        "request_id", "ein", col("filings").isNotNull().alias("found"), *result_columns
    )


def summary_cards(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Return four formatted metrics from each organization's active filing, plus roster size."""
    roster_counts = (
        personnel.groupBy(*ROSTER_KEY).count().toDF("ein", "active_year", "people")
    )
    return (
        active_filings(organizations, filings, year)
        .join(roster_counts, ["ein", "active_year"], "left")
        .select(
            "ein",
            "active_year",
            format_currency("totrevenue").alias("revenue_text"),
            format_percent("margin_pct").alias("margin_text"),
            format_count("noemployees").alias("employees_text"),
            format_currency("compnsatncurrofcr").alias("officer_comp_text"),
            coalesce_zero("people").alias("people"),
        )
    )


def roster_report(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    year: int | None = None,
) -> DataFrame:
    """Format each organization's active-year roster for display and flag large pay changes."""
    currency_columns = {
        "base_text": "base_comp",
        "related_text": "related_comp",
        "other_text": "other_comp",
        "total_text": "total_comp",
        "prior_text": "prior_yr_total_comp",
        "change_text": "comp_change_dollars",
    }
    flags = comp_change_flags("comp_change_dollars", "comp_change_pct")
    active_df = active_filings(organizations, filings, year)
    return _build_active_rosters(personnel, active_df, bundled=True).select(
        "personnel_id",
        *ROSTER_KEY,
        "position",
        coalesce_empty("person_name").alias("person_name"),
        coalesce_empty("title").alias("title"),
        coalesce(col("hours_per_week").cast("string"), lit(MISSING_PLACEHOLDER)).alias(
            "hours_text"
        ),
        *(
            format_currency(source).alias(target)
            for target, source in currency_columns.items()
        ),
        format_percent("comp_change_pct", signed=True).alias("pct_text"),
        *(flag.alias(name) for name, flag in flags.items()),
        coalesce("is_officer", lit(False)).alias("is_officer"),
    )


def _format_finance_line() -> Column:
    employee_count = nullif("noemployees", lit(0)).cast("string")
    return format_string(
        "%s: Revenue %s, Surplus %s, Margin %s, Employees %s",
        "tax_prd_yr",
        format_currency("totrevenue"),
        format_currency("surplus"),
        format_percent("margin_pct", missing="N/A"),
        coalesce(employee_count, lit("N/A")),
    )


def _format_person_line() -> Column:
    person_text = format_string(
        "%s | %s | %s | Total: %s",
        "tax_prd_yr",
        "person_name",
        "title",
        format_currency("total_comp"),
    )
    change_text = when(
        col("comp_change_pct").isNotNull(),
        format_percent("comp_change_pct", signed=True),
    )
    return concat_ws(" | YoY: ", person_text, change_text)


def analyst_briefs(
    organizations: DataFrame,
    filings: DataFrame,
    personnel: DataFrame,
    year: int | None = None,
    template: str = BRIEF_TEMPLATE,
) -> DataFrame:
    """Build a plain-text brief of each organization's identity, yearly finances and top pay.

    ``template`` is a format string with ``identity``, ``finances`` and ``people`` placeholders.
    """
    active_df = active_filings(organizations, filings, year)
    finance_lines = (
        filing_history(filings)
        .groupBy("ein")
        .agg(
            _collect_ordered(_format_finance_line(), descending=True).alias("finances")
        )
    )
    paid_personnel = _get_active_personnel(personnel, active_df).filter(
        "total_comp > 0"
    )
    people_lines = (
        top_k_per_group(paid_personnel, ["ein"], PAY_RANK_ORDER, TOP_PAID_LIMIT)
        .groupBy("ein")
        .agg(_collect_ordered(_format_person_line()).alias("people"))
    )
    identity_line = format_string(
        "%s (EIN: %s, NTEE: %s, %s, %s)",
        "org_name",
        "ein",
        "ntee_code",
        "org_city",
        "org_state",
    )
    printf_template = template.replace("%", "%%").format(
        identity="%1$s", finances="%2$s", people="%3$s"
    )
    brief = format_string(
        printf_template, "identity_line", "finance_lines", "people_lines"
    )
    return (
        active_df.select("ein", "active_year")
        .join(finance_lines, "ein")
        .join(select_identity_columns(organizations), "ein")
        .join(people_lines, "ein", "left")
        .select(
            "ein",
            "active_year",
            identity_line.alias("identity_line"),
            concat_ws("\n", "finances").alias("finance_lines"),
            concat_ws("\n", "people").alias("people_lines"),
        )
        .withColumn("brief", brief)
    )
