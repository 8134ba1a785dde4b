"""Row builders for the input tables. All organizations, people and corrupt files are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from datetime import UTC, datetime, timedelta

LANDED_AT = datetime(2026, 4, 1, tzinfo=UTC)
NOW = datetime(2026, 7, 1, tzinfo=UTC)


def organization(ein, name="Test Clinic", **overrides):
    return {
        "ein": ein,
        "name": name,
        "state": "IL",
        "city": "Peoria",
        "ntee_code": "E22",
        **overrides,
    }


def filing(
    filing_id, ein, tax_prd, revenue=20_000_000, expenses=19_000_000, **overrides
):
    financials = {
        "totrevenue": revenue,
        "totfuncexpns": expenses,
        "compnsatncurrofcr": 90_000,
    }
    return {"id": filing_id, "ein": ein, "tax_prd": tax_prd, **financials, **overrides}


def person(person_id, ein, year, name, pay, title="CEO", **overrides):
    base_fields = {
        "id": person_id,
        "ein": ein,
        "tax_prd_yr": year,
        "person_name": name,
        "title": title,
    }
    return {
        **base_fields,
        "compensation": pay,
        "related_comp": 0,
        "other_comp": 0,
        **overrides,
    }


def _fetch(fetch_id, payload):
    fetched_at = LANDED_AT + timedelta(minutes=7 * fetch_id)
    return {
        "fetch_id": fetch_id,
        "http_status": 200,
        "fetched_at": fetched_at,
        "body": json.dumps(payload),
    }


def search_page(fetch_id, page, records, state="IL", **overrides):
    request = {"crawl_id": 1, "state": state, "ntee": "4", "c_code": "3", "page": page}
    return {**_fetch(fetch_id, {"organizations": records}), **request, **overrides}


def document(fetch_id, ein, filings, **overrides):
    request = {"ein": ein, "source_url": f"https://registry.example/{fetch_id}"}
    return {**_fetch(fetch_id, {"filings_with_data": filings}), **request, **overrides}


def officer(name, pay="0", title="CEO", **children):
    """Build the XML element for one person, omitting child elements whose value is None."""
    children = {
        "PersonNm": name,
        "TitleTxt": title,
        "ReportableCompFromOrgAmt": pay,
        **children,
    }
    inner_xml = "".join(
        f"<{tag}>{text}</{tag}>" for tag, text in children.items() if text is not None
    )
    return f"<Form990PartVIISectionAGrp>{inner_xml}</Form990PartVIISectionAGrp>"


def xml_return(ein, year, *officers):
    return (
        '<?xml version="1.0" encoding="utf-8"?><Return xmlns="urn:example:returns"><ReturnHeader>'
        f"<TaxPeriodEndDt>{year}-12-31</TaxPeriodEndDt>"
        "<PreparerFirmGrp><EIN>999999999</EIN></PreparerFirmGrp>"
        f"<Filer><EIN>{ein}</EIN></Filer></ReturnHeader>"
        f"<ReturnData><IRS990>{''.join(officers)}</IRS990></ReturnData></Return>"
    )


def build_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive_file:
        for index, member in enumerate(members):
            archive_file.writestr(f"{index}_public.xml", member)
    return buffer.getvalue()


def archive(archive_id, year, members, suffix="01A", **overrides):
    path = f"drop_{archive_id}/{year}/{year}_TEOS_XML_{suffix}.zip"
    metadata = {"archive_id": archive_id, "file_path": path, "landed_at": LANDED_AT}
    return {**metadata, "zip_bytes": build_zip_bytes(members), **overrides}


def return_file(file_id, xml_text):
    metadata = {
        "file_id": file_id,
        "file_name": f"{file_id}.xml",
        "landed_at": LANDED_AT,
    }
    return {**metadata, "xml_text": xml_text}
