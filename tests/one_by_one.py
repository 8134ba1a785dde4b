"""Sequential pure-Python reference for reading archives and returns, used to verify Spark jobs."""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.support import read_input_rows, run_sql_query


def normalize_ein(text):
    digits = (text or "").replace("-", "").strip()
    return f"{int(digits):09d}" if re.fullmatch("[0-9]+", digits) else None


def _first_element_text(elements):
    return "".join(node.data for node in elements[0].childNodes) if elements else ""


def _parse_person(group):
    def child_text(tag):
        return _first_element_text(
            [node for node in group.childNodes if node.localName == tag]
        )

    if not child_text("PersonNm"):
        return None
    hours = Decimal(child_text("AverageHoursPerWeekRt") or 0).quantize(
        Decimal("0.1"), ROUND_HALF_UP
    )
    amounts = {
        "compensation": int(child_text("ReportableCompFromOrgAmt") or 0),
        "related_comp": int(child_text("ReportableCompFromRltdOrgAmt") or 0),
        "other_comp": int(child_text("OtherCompensationAmt") or 0),
    }
    if abs(hours) >= 10_000 or any(
        not -(2**63) <= amount < 2**63 for amount in amounts.values()
    ):
        raise OverflowError
    return {
        "person_name": child_text("PersonNm").strip(),
        "title": child_text("TitleTxt").strip(),
        **amounts,
        "hours_per_week": hours,
        "is_officer": child_text("OfficerInd") == "X",
        "is_key_employee": child_text("KeyEmployeeInd") == "X",
    }


def parse_return(xml_text):
    """Parse a return's header and ``people``, which is None if any person has an invalid number."""
    try:
        root = minidom.parseString((xml_text or "").lstrip("\ufeff"))
    except ExpatError:
        null_fields = dict.fromkeys(["ein", "tax_year", "person_groups", "people"])
        return {"well_formed": False, **null_fields}
    eins = [
        e
        for e in root.getElementsByTagNameNS("*", "EIN")
        if e.parentNode.localName == "Filer"
    ]
    year = _first_element_text(root.getElementsByTagNameNS("*", "TaxPeriodEndDt"))[:4]
    groups = root.getElementsByTagNameNS("*", "Form990PartVIISectionAGrp")
    try:
        people = [person for person in map(_parse_person, groups) if person]
    except (ValueError, ArithmeticError):
        people = None
    return {
        "well_formed": True,
        "ein": normalize_ein(_first_element_text(eins)),
        "tax_year": (int(year) or None) if year.isdigit() else None,
        "person_groups": len(groups),
        "people": people,
    }


def read_parsed_files(data_dir):
    texts = {
        row["file_id"]: row["xml_text"]
        for row in read_input_rows(data_dir, "return_files")
    }
    return [
        {"file_id": file_id, **parse_return(texts[file_id])}
        for file_id in sorted(texts)
    ]


def read_selected_archives(data_dir):
    """Map the id of each archive selected for loading to its year, in load order."""
    archives = run_sql_query(data_dir, "select_archives")
    selected = [row for row in archives if row["verdict"] == "selected"]
    selected.sort(
        key=lambda row: (row["archive_year"], row["suffix"], row["archive_id"])
    )
    return {row["archive_id"]: row["archive_year"] for row in selected}


def read_zip_members(data_dir):
    archive_rows = read_input_rows(data_dir, "return_archives")
    zip_bytes_by_id = {row["archive_id"]: row["zip_bytes"] for row in archive_rows}
    columns = ("archive_id", "position", "member_name", "status", "xml_text")
    members = []
    for archive_id in read_selected_archives(data_dir):
        try:
            archive = zipfile.ZipFile(io.BytesIO(zip_bytes_by_id[archive_id]))
        except zipfile.BadZipFile:
            members.append((archive_id, 0, None, "bad_archive", None))
            continue
        for position, entry in enumerate(archive.infolist(), start=1):
            try:
                read_result = ("ok", archive.read(entry).decode("utf-8"))
            except UnicodeDecodeError:
                read_result = ("not_utf8", None)
            except (zipfile.BadZipFile, zlib.error):
                read_result = ("damaged", None)
            members.append((archive_id, position, entry.filename, *read_result))
    return [dict(zip(columns, member, strict=True)) for member in members]


def filing_ids_by_ein_year(data_dir):
    """Return filing ids grouped by EIN and tax year."""
    filing_ids = {}
    for row in read_input_rows(data_dir, "filings"):
        filing_ids.setdefault((row["ein"], int(row["tax_prd"][:4])), []).append(
            row["id"]
        )
    return filing_ids


def make_return_classifier(data_dir, extra_personnel=()):
    """Build a function that maps a parsed return to its load outcome and filing id."""
    target_eins = {
        normalize_ein(row["ein"]) for row in read_input_rows(data_dir, "organizations")
    } - {None}
    personnel = [*read_input_rows(data_dir, "personnel"), *extra_personnel]
    loaded_keys = {(normalize_ein(row["ein"]), row["tax_prd_yr"]) for row in personnel}
    filing_ids = filing_ids_by_ein_year(data_dir)

    def classify(parsed):
        key = (parsed["ein"], parsed["tax_year"])
        skip_reasons = {
            "malformed": not parsed["well_formed"],
            "not_target": parsed["ein"] not in target_eins,
            "no_year": parsed["tax_year"] is None,
            "already_loaded": key in loaded_keys,
            "bad_number": parsed["people"] is None,
            "no_people": not parsed["people"],
            "no_filing": key not in filing_ids,
        }
        outcome = next(
            (reason for reason, applies in skip_reasons.items() if applies), "loaded"
        )
        return outcome, min(filing_ids[key]) if outcome == "loaded" else None

    return classify


def load_personnel(data_dir, years=(2023, 2024, 2025), extra_personnel=()):
    """Return the rows a load would insert and per-archive counts of outcomes and people."""
    classify = make_return_classifier(data_dir, extra_personnel)
    counts_by_archive = {
        key: Counter()
        for key, year in read_selected_archives(data_dir).items()
        if year in years
    }
    inserted = {}
    for member in read_zip_members(data_dir):
        if (counts := counts_by_archive.get(member["archive_id"])) is None:
            continue
        parsed = parse_return(member["xml_text"])
        outcome, filing_id = classify(parsed)
        counts[outcome if member["status"] == "ok" else member["status"]] += 1
        filing_fields = {
            "filing_id": filing_id,
            "ein": parsed["ein"],
            "tax_prd_yr": parsed["tax_year"],
        }
        for person in parsed["people"] if outcome == "loaded" else ():
            key = (
                parsed["ein"],
                parsed["tax_year"],
                person["person_name"],
                person["title"],
            )
            counts["attempted"] += 1
            counts["inserted"] += key not in inserted
            inserted.setdefault(key, filing_fields | person)
    return list(inserted.values()), counts_by_archive
