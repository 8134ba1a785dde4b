"""Table definitions: columns, keys, constraints and derived columns.

An EIN is an organization's nine-digit tax ID, stored as a string. Amounts are in whole dollars.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column

from exemptlake.functions.finance import filing_ratios
from exemptlake.functions.text import normalize_org_name

_VARCHAR_PATTERN = re.compile(r"varchar\((\d+)\)")


@dataclass(frozen=True, eq=False)
class Table:
    """A table's schema and constraints.

    ``varchar(n)`` columns map to plain Spark strings, because Spark would otherwise fail an entire
    write on one overlong value. Lengths are validated by the loads and the constraint audit
    instead. A table with a ``year_column`` is partitioned by year.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_key: tuple[str, Table] | None = None
    derived: Callable[[], dict[str, Column]] = dict
    year_column: str | None = None

    @property
    def types(self) -> dict[str, str]:
        """The Spark type of each stored column."""
        return {
            name: _VARCHAR_PATTERN.sub("string", dtype)
            for name, dtype in self.columns.items()
        }

    @property
    def max_lengths(self) -> dict[str, int]:
        """The maximum length of each ``varchar`` column, in characters."""
        matches = {
            name: _VARCHAR_PATTERN.fullmatch(dtype)
            for name, dtype in self.columns.items()
        }
        return {name: int(match[1]) for name, match in matches.items() if match}

    @property
    def ddl(self) -> str:
        """The DDL schema string used to read the table's files."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())


# A row's source position in the landed input, encoded as a sort key in arrival order.
# Distinguishes late or duplicate deliveries from newer data. Null for rows written by other means.
ARRIVAL_ORDER_TYPE = "array<bigint>"

# Organization attributes from the registry, using its field names.
ORGANIZATION_FIELDS = {
    "ein": "varchar(10)",
    "name": "string",
    "city": "varchar(100)",
    "state": "varchar(2)",
    "zipcode": "varchar(10)",
    "ntee_code": "varchar(10)",
    "ntee_major": "smallint",
    "subseccd": "varchar(5)",
    "ruling_date": "varchar(6)",
    "asset_cd": "smallint",
    "income_cd": "smallint",
    "affiliation": "smallint",
    "classification": "varchar(10)",
    "deductibility": "smallint",
    "foundation": "smallint",
    "activity": "varchar(10)",
    "organization": "smallint",
    "status": "smallint",
    "tax_period": "varchar(6)",
    "acct_pd": "smallint",
    "filing_req_cd": "smallint",
    "sort_name": "string",
}

# Fields loaded from an annual return (Form 990), using the source's field names.
FILING_FIELDS = {
    "ein": "varchar(10)",
    "tax_prd": "varchar(6)",  # tax period end, YYYYMM
    "form_type": "varchar(10)",
    "org_name": "string",
    "address": "string",
    "city": "varchar(100)",
    "state": "varchar(2)",
    "zipcode": "varchar(10)",
    "totrevenue": "bigint",
    "totfuncexpns": "bigint",  # expenses
    "totassetsend": "bigint",
    "totliabend": "bigint",  # liabilities
    "netassetsend": "bigint",
    "prgmservrev": "bigint",  # program service revenue
    "investinc": "bigint",
    "othrevnue": "bigint",
    "grscontribs": "bigint",  # gross contributions
    "fedgrnts": "bigint",  # federal grants
    "totprgmexpns": "bigint",  # program expenses
    "totgrants": "bigint",
    "totmgmtexpns": "bigint",  # management expenses
    "totfndrsng": "bigint",  # fundraising expenses
    "compnsatncurrofcr": "bigint",  # total officer compensation
    "othrsalwages": "bigint",
    "payrolltx": "bigint",
    "noemployees": "int",
    "noemplyeesw2": "int",
    "noindcontractor": "int",
    "pdf_url": "string",
    "source_url": "string",
    "raw_json": "string",  # source payload from the latest fetch
}

# Filing columns not populated at load time. The backfill job promotes them from ``raw_json``.
PROMOTED_FIELDS = {
    "royaltsinc": "bigint",
    "miscrevtot": "bigint",
    "grsincfndrsng": "bigint",
    "netincfndrsng": "bigint",
    "profndraising": "bigint",
    "grsincgaming": "bigint",
    "netincgaming": "bigint",
    "netrntlinc": "bigint",
    "txexmptbndsend": "bigint",
    "unrelbusinc": "boolean",  # has unrelated business income
    "nonpfrea": "varchar(10)",  # reason for non-private-foundation status
}

# Fields reported for each person listed on a return.
PERSON_FIELDS = {
    "person_name": "string",
    "title": "string",
    "compensation": "bigint",  # from the organization
    "related_comp": "bigint",  # from related organizations
    "other_comp": "bigint",
    "hours_per_week": "decimal(5,1)",
    "is_officer": "boolean",
    "is_key_employee": "boolean",
}

ORGANIZATIONS = Table(
    "organizations",
    {
        **ORGANIZATION_FIELDS,
        "first_seen_at": "timestamp",
        "last_refreshed_at": "timestamp",
        "first_arrival": ARRIVAL_ORDER_TYPE,
        "last_arrival": ARRIVAL_ORDER_TYPE,
    },
    key=("ein",),
    required=("ein", "name"),
    derived=cache(lambda: {"name_normalized": normalize_org_name("name")}),
)

FILINGS = Table(
    "filings",
    {
        "id": "bigint",
        **FILING_FIELDS,
        "ingested_at": "timestamp",
        **PROMOTED_FIELDS,
        "first_arrival": ARRIVAL_ORDER_TYPE,
        "last_arrival": ARRIVAL_ORDER_TYPE,
    },
    key=("id",),
    required=("id", "ein", "tax_prd"),
    unique=("ein", "tax_prd"),
    foreign_key=("ein", ORGANIZATIONS),
    derived=cache(filing_ratios),
    year_column="tax_prd_yr",
)

PERSONNEL = Table(
    "personnel",
    {
        "id": "bigint",
        "filing_id": "bigint",
        "ein": "varchar(10)",
        "tax_prd_yr": "smallint",
        **PERSON_FIELDS,
        "ingested_at": "timestamp",
        "first_arrival": ARRIVAL_ORDER_TYPE,
    },
    key=("id",),
    required=("id",),
    unique=("ein", "tax_prd_yr", "person_name", "title"),
    foreign_key=("filing_id", FILINGS),
    year_column="tax_prd_yr",
)

AI_ANALYSES = Table(
    "ai_analyses",
    {
        "id": "bigint",
        "filing_id": "bigint",
        "ein": "varchar(10)",
        "tax_prd_yr": "smallint",
        "model": "varchar(60)",
        "insights": "string",  # JSON
        "outlook": "string",
        "flags": "string",  # JSON
        "raw_response": "string",
        "tokens_in": "int",
        "tokens_out": "int",
        "cost_usd": "decimal(10,6)",
        "analyzed_at": "timestamp",
    },
    key=("id",),
    required=("id", "ein", "model"),
    unique=("filing_id",),
    foreign_key=("filing_id", FILINGS),
)

JOB_RUNS = Table(
    "job_runs",
    {
        "id": "bigint",
        "job": "varchar(30)",
        "status": "varchar(20)",
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "orgs_processed": "bigint",
        "orgs_errored": "bigint",
        "notes": "string",
    },
    key=("id",),
    required=("id", "job", "status"),
)

STORED_TABLES = (ORGANIZATIONS, FILINGS, PERSONNEL, AI_ANALYSES, JOB_RUNS)

# Landing tables. Keys increase in arrival order; rows with the same key are duplicates.

SEARCH_PAGES = Table(
    "search_pages",
    {
        "fetch_id": "bigint",
        "crawl_id": "bigint",
        "state": "string",
        "ntee": "string",
        "c_code": "string",
        "page": "int",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("fetch_id",),
)

ORG_DOCUMENTS = Table(
    "org_documents",
    {
        "fetch_id": "bigint",
        "ein": "string",
        "source_url": "string",
        "http_status": "int",
        "fetched_at": "timestamp",
        "body": "string",
    },
    key=("fetch_id",),
)

RETURN_ARCHIVES = Table(
    "return_archives",
    {
        "archive_id": "bigint",
        "file_path": "string",
        "listed_bytes": "bigint",
        "landed_at": "timestamp",
        "zip_bytes": "binary",
    },
    key=("archive_id",),
)

RETURN_FILES = Table(
    "return_files",
    {
        "file_id": "bigint",
        "file_name": "string",
        "landed_at": "timestamp",
        "xml_text": "string",
    },
    key=("file_id",),
)

PROFILE_REQUESTS = Table(
    "profile_requests",
    {
        "request_id": "bigint",
        "ein": "string",
        "tax_year": "int",
        "requested_at": "timestamp",
    },
    key=("request_id",),
)

SAVED_SEARCHES = Table(
    "saved_searches",
    {
        "search_id": "bigint",
        "state": "string",
        "ntee": "string",
        "tax_year": "int",
        "search_text": "string",
        "rev_min": "double",
        "rev_max": "double",
    },
    key=("search_id",),
)
