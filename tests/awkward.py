"""Small edge-case tables with many ties, nulls, hot keys, duplicates and malformed payloads.

All data here, including the corrupted texts and archives, is synthetic.
"""

from __future__ import annotations

import json
import random
import zipfile
from datetime import timedelta
from decimal import Decimal

from exemptlake.schema import FILING_FIELDS, PROMOTED_FIELDS
from tests import builders

EINS = [f"{number:09d}" for number in range(10_000_001, 10_000_061)]
HOT_EIN = EINS[0]
UNKNOWN_EIN = "777000777"

ORGANIZATION_NAMES = [
    *["Lakeside Family Clinic"] * 6,
    "CLINIC, FAMILY LAKESIDE",
    "Lakeside Family Clinics",
    "Lakeside Family Clinics Inc",
    "The Lakeside Family Clinics Inc.",
    " St. Mary Hospital ",
    "St Marys Hospital",
    "\tÉCOLE de Santé",
    "école de sante",
    "100% Care_Fund",
    'Care "Fund"\nC\\O Trust',
    "健康 中心 𠀋𠀋",
    "A",
    "a b",
    "?!",
    "",
]
PERSON_NAMES = [
    *["VACANT"] * 14,
    *(
        f"{first} {last}"
        for first in ("Pat", "Sam", "Zoë", "Kim")
        for last in "ABCDEFGHIJ"
    ),
    "PAT  A ",
    "ZOË B",
    "",
    " ",
    None,
]
REVENUES = [
    None,
    0,
    -5_000,
    160,
    9_999_999,
    10**7,
    10**7,
    16 * 10**6,
    16 * 10**6,
    1_250_000_000,
]
MESSY_CODES = [
    None,
    0,
    7,
    -82.9,
    "1.5e3",
    " 12 ",
    "12.7",
    "12d",
    "NaN",
    "4,100",
    "",
    True,
    [1],
]
MESSY_NUMBERS = [*MESSY_CODES, 50_000]
PERIODS = [202112, 202206, 202212, "202312"] * 8 + [0, "", None, "FY2022", "2022-12"]
HOURS = ["37.55", "-0.05", " 40 ", ".5", "", None] * 9 + ["9999.95", "x"]


def _generate_organizations(choice):
    return [
        builders.organization(
            ein,
            choice(ORGANIZATION_NAMES),
            state=choice(["IL"] * 6 + ["CA", "il", "", None, "ILL"]),
            city=choice(["Peoria"] * 5 + ["Cairo", "", None]),
            ntee_code=choice(["E22"] * 6 + ["F30", "e22", "Z99", "", None]),
            status=choice([1, 1, 1, 12, None]),
            last_refreshed_at=choice([builders.LANDED_AT, None]),
        )
        for ein in EINS
    ]


def _generate_raw_filing(choice):
    int_fields = [
        name
        for name, dtype in (FILING_FIELDS | PROMOTED_FIELDS).items()
        if dtype.endswith("int")
    ]
    return {
        **{name: choice(MESSY_NUMBERS) for name in int_fields if choice([True, False])},
        "tax_prd": choice(PERIODS),
        "totrevenue": choice(REVENUES * 4 + ["2.0e7", 1e30]),
        "compnsatncurrofcr": choice([None, 49_999, 50_000, "90000", 90_000]),
        "formtype": choice([0, 1, "0", None]),
        "form_type": choice(["990", "990EZ", False]),
        "orgs": choice([[], [{}], [{"name": "ST MARY"}], None, "none"]),
        "unrelbusinc": choice(["Y", " n ", True, False, "true", 1, None]),
        "nonpfrea": choice(["03", 3, "", 2.5, "12345678901", None]),
        choice(["remarks", "Remarks", "audit.firm"]): choice(
            ["text", {"by": "x"}, [], None]
        ),
    }


def _generate_filings(rng):
    choice = rng.choice
    periods = [f"{year}{month}" for year in range(2018, 2026) for month in ("06", "12")]
    filer_eins = [*EINS[:48], UNKNOWN_EIN]
    keys = [
        (ein, period)
        for ein in filer_eins
        for period in rng.sample(periods, choice([1, 5, 9]))
    ]
    rng.shuffle(keys)
    return [
        builders.filing(
            3 * index + 1,
            ein,
            period,
            choice(
                [
                    *REVENUES,
                    rng.randrange(10, 30) * 10**6,
                    rng.randrange(10, 30) * 10**6,
                ]
            ),
            choice(
                [None, 137, 10**7, 13_700_000, 2 * 10**7, 2 * 10**7 + 400, 33 * 10**6]
            ),
            compnsatncurrofcr=choice(
                [None, 0, 49_999, 50_000, 100_000, 100_000, 1_150_000]
            ),
            prgmservrev=choice([None, 0, 8 * 10**6, -7]),
            grscontribs=choice([None, 7, 5 * 10**6]),
            noemployees=choice([None, 0, 12, 1_234_567]),
            state=choice(["IL", "", None]),
            raw_json=choice(
                [json.dumps(_generate_raw_filing(choice))] * 6
                + [None, "[1]", '{"royaltsinc": 1']
            ),
            ingested_at=choice([builders.LANDED_AT, None]),
        )
        for index, (ein, period) in enumerate(keys)
    ]


def _generate_personnel(rng, filings):
    choice = rng.choice
    hot_key_filings = [filing for filing in filings if filing["ein"] == HOT_EIN]
    rows = []
    for person_id in range(1, 1_501):
        filing = choice(choice([filings, filings, hot_key_filings]))
        rows.append(
            builders.person(
                person_id,
                choice([filing["ein"]] * 12 + [None, filing["ein"][1:]]),
                choice([int(filing["tax_prd"][:4])] * 6 + [2020, 2020, 2020, None]),
                choice(PERSON_NAMES),
                choice(
                    [
                        None,
                        -900,
                        0,
                        0,
                        0,
                        999,
                        100_000,
                        100_000,
                        120_000,
                        120_010,
                        999_999,
                    ]
                ),
                choice(
                    [
                        "CEO",
                        "ceo ",
                        "Trustee",
                        'VP, "Care"\r\n',
                        f"CHAPTER {person_id}",
                        "",
                        None,
                    ]
                ),
                filing_id=choice(
                    [filing["id"]] * 12 + [None, 2, choice(filings)["id"]]
                ),
                related_comp=choice([None, 0, 0, 0, 5_000]),
                other_comp=choice([None, 0, 0, 0, 0]),
                hours_per_week=choice([None, Decimal("0.0"), Decimal("37.5")]),
                is_officer=choice([True, True, False, None]),
                is_key_employee=choice([True, False, None]),
            )
        )
    return [row for row in rows if row["tax_prd_yr"] != 2022 or row["ein"] in EINS[:3]]


def _generate_analyses(rng, filings):
    flags = [
        '["Debt", " debt", 3, null, ""]',
        '["3", "late"]',
        '{"a": "b"}',
        '["cut',
        "[]",
        None,
    ]
    timestamps = [None, builders.LANDED_AT, builders.LANDED_AT - timedelta(days=1)]
    return [
        {
            "id": analysis_id,
            "filing_id": rng.choice([filing["id"]] * 8 + [None, filing["id"] + 1]),
            "ein": filing["ein"],
            "tax_prd_yr": rng.choice([2020, 2023, None]),
            "model": "test",
            "outlook": rng.choice(["Stable.", None]),
            "flags": rng.choice(flags),
            "analyzed_at": rng.choice(timestamps),
        }
        for analysis_id, filing in enumerate(rng.sample(filings, 120), start=1)
    ]


def _maybe_inject_fault(rng, fetch):
    faults = [
        {"http_status": 500},
        {"http_status": 404},
        {"http_status": None, "body": None},
        {"body": fetch["body"][:-1]},
        {"body": fetch["body"] + " and more"},
        {"body": f"[{fetch['body']}]"},
        {"body": '{"other": [1]}'},
    ]
    return fetch | rng.choice(faults) if rng.random() < 0.2 else fetch


def _generate_search_record(choice):
    ein = choice(
        [choice(EINS), choice(EINS), HOT_EIN, f"2000000{choice(range(10, 30))}"]
    )
    record = {
        "ein": choice(
            [ein, int(ein), f" {ein[:2]}-{ein[2:]} "] * 4 + [None, "n/a", 1.5]
        ),
        "name": choice(["Old Name", "Old Name", "New Name", "", None, "é" * 501]),
        "strname": choice(["Second Name", 0]),
        "state": choice(["IL", "IL", None]),
        "zipcode": choice(["0", 0, 61602, False]),
        "ntee_major": choice([4, 4, 4, "4", 0, "", None, "E"]),
        "asset_cd": choice(MESSY_CODES),
        "status": choice([1] * 400 + [32_768]),
        "ruling_date": choice([199901] * 400 + ["1999-01-01"]),
    }
    return choice([record] * 20 + [None, "withheld"])


def _generate_search_pages(rng):
    requests = [
        (crawl_id, rng.choice([state, state.lower()]), page)
        for crawl_id in (1, 2, 3)
        for state in ("IL", "CA", "DC", "PR", "WY", "NY", "TX", "GU")
        for page in (-1, 0, 0, 1, 2, 3)
        if rng.random() < 0.85
    ]
    rng.shuffle(requests)
    pages = []
    for fetch_id, (crawl_id, state, page) in enumerate(requests, start=1):
        records = [
            _generate_search_record(rng.choice)
            for _ in range(rng.choice([25, 25, 25, 26, 24, 0]))
        ]
        sector = rng.choice(["4"] * 15 + ["5"])
        fetch = builders.search_page(
            fetch_id, page, records, state, crawl_id=crawl_id, ntee=sector
        )
        pages.append(_maybe_inject_fault(rng, fetch))
    return pages


def _generate_documents(rng):
    choice = rng.choice
    fetches = []
    for fetch_id in range(1, 151):
        num_filings = rng.randrange(5)
        raw_filings = [
            choice([_generate_raw_filing(choice)] * 9 + [None, "withheld"])
            for _ in range(num_filings)
        ]
        ein = choice(
            [
                HOT_EIN,
                choice(EINS[:12]),
                choice([*EINS[44:], UNKNOWN_EIN, "01-0000002x"]),
            ]
        )
        fetches.append(
            _maybe_inject_fault(rng, builders.document(fetch_id, ein, raw_filings))
        )
    return fetches


def _generate_xml_return(choice):
    officers = [
        builders.officer(
            choice(
                [
                    "Pat A",
                    " Pat A\n",
                    "Sam B",
                    "Zoë &amp; C",
                    "<![CDATA[K<m]]>",
                    " ",
                    "",
                    None,
                ]
            ),
            choice(
                ["100", "200", " +7 ", "-3", "", None] * 8 + ["12.5", "9" * 19, " "]
            ),
            choice(["CEO", "CEO", "\tCFO ", "", None]),
            AverageHoursPerWeekRt=choice(HOURS),
            OtherCompensationAmt=choice(["5", None]),
            OfficerInd=choice(["X", "x", " X ", None]),
            KeyEmployeeInd=choice(["X", "1", None]),
        )
        for _ in range(choice([0, 1, 3, 5]))
    ]
    ein = choice([*EINS[:12], EINS[55]])
    text = builders.xml_return(
        choice(
            [ein, ein, int(ein), f" {ein[:2]}-{ein[2:]}"] * 3
            + [UNKNOWN_EIN, "none", ""]
        ),
        choice([2022] * 9 + [2021, 2023, "0000", "12/3"]),
        *officers,
    )
    namespaced_xml = text.replace("Filer>", "e:Filer>").replace(
        "<Return ", '<Return xmlns:e="urn:e" '
    )
    form_990ez_xml = text.replace("IRS990>", "IRS990EZ>")
    return choice(
        [text] * 9
        + [
            "\ufeff" + text,
            namespaced_xml,
            form_990ez_xml,
            text[:-3],
            text + "<x/>",
            "",
        ]
    )


def _generate_archives(choice):
    archives = []
    for archive_id in range(1, 41):
        members = [
            choice([_generate_xml_return(choice)] * 12 + [b"\xff\xfe"])
            for _ in range(choice([0, 4, 9]))
        ]
        year = choice([2023, 2024, 2025] * 3 + [2022])
        suffix = choice(["01A", "10A"] * 5 + ["11A"])
        row = builders.archive(archive_id, year, members, suffix)
        uncompressed = builders.build_zip_bytes(members, zipfile.ZIP_STORED)
        faults = [
            {"zip_bytes": None},
            {"zip_bytes": b""},
            {"zip_bytes": row["zip_bytes"][:-30]},
            {"zip_bytes": uncompressed.replace(b"Filer", b"Fixer", 1)},
            {"listed_bytes": 419_430_400},
            {"listed_bytes": 419_430_401},
            {"file_path": row["file_path"] + ".tmp"},
            {"file_path": row["file_path"].replace("/2", "/1", 1)},
        ]
        archives.append(
            row | (faults[archive_id // 2 % len(faults)] if archive_id % 2 else {})
        )
    return archives


def _generate_saved_searches(choice):
    search_texts = [
        "clinic",
        "st__m",
        "100\\%",
        "ÉCOLE",
        "\\care",
        "c\\\\o",
        "fund\\",
        '"_c',
    ]
    return [
        {
            "search_id": search_id,
            "state": choice([None, None, "", "IL", "il"]),
            "ntee": choice([None, None, "", "E", "e", "E2"]),
            "tax_year": choice([None, None, None, 2024, 2025, 0]),
            "search_text": choice(
                [None, None, "", *search_texts, "famly clinic", "健康 𠀋𠀋"]
            ),
            "rev_min": choice([None, None, 0.0, -1e4, 9_999_999.5, 1.6e7]),
            "rev_max": choice([None, 0.0, 1.6e7]),
        }
        for search_id in range(1, 201)
    ]


def _with_duplicates(rng, rows):
    duplicated_rows = (
        rows + rng.sample(rows, len(rows) // 5) + rows[1:2] * (len(rows) // 3)
    )
    rng.shuffle(duplicated_rows)
    return duplicated_rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    filings = _generate_filings(rng)
    requests = [
        {
            "request_id": request_id,
            "ein": choice(
                [HOT_EIN, choice(EINS), choice(EINS), UNKNOWN_EIN, f" {HOT_EIN}"]
            ),
            "tax_year": choice([None, 0, 2020, 2023, 1999, 70_000]),
            "requested_at": builders.LANDED_AT,
        }
        for request_id in range(200)
    ]
    files = [
        builders.return_file(file_id, _generate_xml_return(choice))
        for file_id in range(1, 150)
    ]
    return {
        "organizations": _generate_organizations(choice),
        "filings": filings,
        "personnel": _generate_personnel(rng, filings),
        "ai_analyses": _generate_analyses(rng, filings),
        "job_runs": [{"id": 7, "job": "01_search", "status": "running"}],
        "search_pages": _with_duplicates(rng, _generate_search_pages(rng)),
        "org_documents": _with_duplicates(rng, _generate_documents(rng)),
        "return_archives": _with_duplicates(rng, _generate_archives(choice)),
        "return_files": _with_duplicates(
            rng, [*files, builders.return_file(150, None)]
        ),
        "profile_requests": _with_duplicates(rng, requests),
        "saved_searches": _generate_saved_searches(choice),
    }
