"""Read the raw responses of the paginated organization search.

A *listing* is the sequence of pages for one state in one crawl. Pagination starts at page 0 and
stops before a missing, failed or empty page, or after a partial page.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    substring,
    to_json,
    try_variant_get,
    upper,
    when,
)

from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.functions.json_values import (
    variant_struct_type,
    coalesce_text,
    to_string_or_digits,
)
from exemptlake.functions.text import normalize_ein
from exemptlake.operators.joins import join_aggregated
from exemptlake.schema import ORGANIZATION_FIELDS, ORGANIZATIONS
from exemptlake.sources.typed_rows import fit_to_table, read_fields

# Postal codes of the 50 states, the District of Columbia and Puerto Rico.
SEARCHED_STATES = tuple("""
    AL AK AZ AR CA CO CT DE FL GA HI ID IL IN IA KS KY LA ME MD MA MI MN MS MO MT
    NE NV NH NJ NM NY NC ND OH OK OR PA RI SC SD TN TX UT VT VA WA WV WI WY DC PR
    """.split())
# Number of records on a full page, and the length that names are truncated to.
PAGE_SIZE = 25
NAME_LENGTH = 500

LISTING_KEY = ("crawl_id", "search_state")


@dataclass(frozen=True)
class SearchScope:
    """Search request filters. Defaults to health (sector group 4) charities under 501(c)(3)."""

    states: Sequence[str] = SEARCHED_STATES
    ntee: str = "4"
    c_code: str = "3"


HEALTH_CHARITIES = SearchScope()


def _filter_to_scope(pages: DataFrame, scope: SearchScope) -> DataFrame:
    return (
        pages.filter((col("ntee") == scope.ntee) & (col("c_code") == scope.c_code))
        .withColumn("search_state", upper("state"))
        .filter(col("search_state").isin(*scope.states))
    )


def latest_fetches(
    pages: DataFrame, scope: SearchScope = HEALTH_CHARITIES
) -> DataFrame:
    """Return the latest fetch per listing and page, without its body. Supports streaming input.

    ``answered`` is true if the fetch succeeded with a JSON object; ``records`` is its record count.
    """
    success_body = when(col("http_status") == 200, col("body"))
    # Cast the members to booleans to validate or count them without copying their contents.
    members = try_variant_get("document", "$", "map<string, boolean>")
    records = try_variant_get("document", "$.organizations", "array<boolean>")
    fetch = struct(
        "fetch_id",
        members.isNotNull().alias("answered"),
        coalesce(array_size(records), lit(0)).alias("records"),
    )
    return (
        with_parsed_json(_filter_to_scope(pages, scope), "document", success_body)
        .groupBy(*LISTING_KEY, "page")
        .agg(F.max(fetch).alias("fetch"))
        .select(*LISTING_KEY, "page", "fetch.*")
    )


def _with_stop_page(fetches: DataFrame) -> DataFrame:
    """Add ``stop_page``, the first page of each listing that is missing or not full.

    It is either page 0 or the page after a full one, so two aggregations find it and no task has
    to sort a whole listing.
    """
    page_markers = expr(f"""
        inline(array(
            named_struct('page', 0L, 'full', false),
            named_struct('page', bigint(page), 'full', records >= {PAGE_SIZE}),
            named_struct('page', page + 1L, 'full', false)))""")
    stop_pages = (
        fetches.select(*LISTING_KEY, page_markers)
        .groupBy(*LISTING_KEY, "page")
        .agg(bool_or("full").alias("full"))
        .filter("page >= 0 AND NOT full")
        .groupBy(*LISTING_KEY)
        .agg(F.min("page").alias("stop_page"))
    )
    return join_aggregated(fetches, stop_pages, LISTING_KEY)


def _is_accepted_page() -> Column:
    return expr("page BETWEEN 0 AND stop_page AND records > 0")


def select_accepted_pages(
    pages: DataFrame, scope: SearchScope = HEALTH_CHARITIES
) -> DataFrame:
    """Return the latest fetch of each page accepted by the pagination rules."""
    return _with_stop_page(latest_fetches(pages.filter("page >= 0"), scope)).filter(
        _is_accepted_page()
    )


def listing_progress(fetches: DataFrame) -> DataFrame:
    """Aggregate ``latest_fetches`` into accepted page and record counts and a status per listing.

    ``progress`` is ``complete`` if the stop page is partial or empty, ``failed`` if its fetch
    failed and ``waiting`` if it is missing. ``pages`` is also the page number to resume from.
    """
    is_stop_page = col("page") == col("stop_page")
    stop_page_ok = bool_or(when(is_stop_page, col("answered")))
    progress = (
        when(stop_page_ok, "complete")
        .when(~stop_page_ok, "failed")
        .otherwise("waiting")
    )
    return (
        _with_stop_page(fetches)
        .groupBy(*LISTING_KEY)
        .agg(
            count_if(_is_accepted_page()).cast("int").alias("pages"),
            F.sum(when(_is_accepted_page(), col("records")).otherwise(0)).alias(
                "records"
            ),
            progress.alias("progress"),
        )
    )


def scan_search_pages(
    pages: DataFrame, scope: SearchScope = HEALTH_CHARITIES
) -> DataFrame:
    """Explode accepted pages into one row per record, as a variant (``record``) and as JSON text.

    Pagination is resolved on narrow rows, so bodies are shuffled only once, for deduplication.
    """
    accepted_pages = select_accepted_pages(pages, scope).select(
        "fetch_id", *LISTING_KEY, "page"
    )
    bodies = _filter_to_scope(pages, scope).select("fetch_id", "fetched_at", "body")
    bodies = bodies.dropDuplicates(["fetch_id"]).join(accepted_pages, "fetch_id")
    return (
        with_parsed_json(bodies, "records", "body", ".organizations", "array<variant>")
        .select("*", posexplode("records").alias("index", "record"))
        .select(
            "fetch_id",
            (col("index") + 1).alias("position"),
            *LISTING_KEY,
            "page",
            to_string_or_digits("try_variant_get(record, '$.ein')").alias("ein_text"),
            to_json("record").alias("record_json"),
            "record",
            "fetched_at",
        )
    )


def map_organizations(records: DataFrame) -> DataFrame:
    """Map scanned records to typed organization rows, with a ``problem`` code (null if valid).

    ``bad_ein`` and ``bad_major`` are parse failures; ``refused`` is a table schema violation.
    """
    field_names = [name for name in ORGANIZATION_FIELDS if name != "ein"]
    values = read_fields("fields", ORGANIZATIONS, field_names) | {
        "ein": normalize_ein("ein_text"),
        "name": substring(
            coalesce_text("fields.name", "fields.strname"), 1, NAME_LENGTH
        ),
    }
    is_bad_major = (to_string_or_digits("fields.ntee_major") != "") & values[
        "ntee_major"
    ].isNull()
    problem = (
        when(col("ein").isNull(), "bad_ein")
        .when(is_bad_major, "bad_major")
        .when(col("refused"), "refused")
    )
    fields = try_variant_get(
        "record", "$", variant_struct_type([*field_names, "strname"])
    )
    return (
        fit_to_table(records.withColumn("fields", fields), ORGANIZATIONS, values)
        .withColumns({"problem": problem, "ntee_major": expr("nullif(ntee_major, 0S)")})
        .select(
            "fetch_id",
            "position",
            *LISTING_KEY,
            *ORGANIZATION_FIELDS,
            "problem",
            "fetched_at",
        )
    )
