"""Tests for ZIP archive and XML return queries against a sequential reference implementation."""

from collections import Counter
from itertools import groupby

from exemptlake.jobs.personnel import MEMBER_ERRORS
from exemptlake.plans import landing
from exemptlake.schema import RETURN_ARCHIVES
from exemptlake.sources import unpacking
from tests import one_by_one
from tests.builders import archive, officer, return_file, xml_return
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    parametrize_queries,
    read_input_rows,
    rows_of,
    drop_columns,
)


def assert_new_ids(rows, data_dir):
    ids = {row["id"] for row in rows}
    assert len(ids) == len(rows)
    assert min(ids) > max(row["id"] for row in read_input_rows(data_dir, "personnel"))


@parametrize_queries("scan_zip_members")
def test_zip_members(result, data_dir):
    assert_same_rows(result.rows, one_by_one.read_zip_members(data_dir))
    assert {row["status"] for row in result.rows} == {
        "ok",
        "damaged",
        "not_utf8",
        "bad_archive",
    }


def test_large_archive_is_extracted_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(unpacking, "BATCH_CHARACTERS", 250)
    archives = to_arrow_table(RETURN_ARCHIVES, [archive(1, 2023, ["x" * 100] * 10)])
    batches = list(unpacking.unzip_batches(archives.to_batches(), max_bytes=100))
    assert [batch.num_rows for batch in batches] == [3, 3, 3, 1]


@parametrize_queries("parse_returns")
def test_return_headers(result, data_dir):
    expected = drop_columns(one_by_one.read_parsed_files(data_dir), "people")
    assert_same_rows(result.rows, expected)


def test_malicious_xml_is_flagged_as_malformed_without_raising(spark, tables):
    # Synthetic XML parser attacks, including entity expansion and an external entity (XXE).
    nested_entities = "".join(
        f'<!ENTITY e{n + 1} "{f"&e{n};" * 10}">' for n in range(9)
    )
    payloads = [
        f'<!DOCTYPE r [<!ENTITY e0 "ha">{nested_entities}]><r>&e9;</r>',
        '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///nowhere">]><Filer><EIN>&x;</EIN></Filer>',
        "<r>\x00</r>",
        xml_return("1", 2022, officer("Zoë A")).replace("utf-8", "utf-16"),
    ]
    input_dir = tables(
        return_files=[
            return_file(*indexed_payload) for indexed_payload in enumerate(payloads)
        ]
    )
    parsed = rows_of(landing.parse_returns(spark, input_dir).orderBy("file_id"))
    assert [row["well_formed"] for row in parsed] == [False, False, False, True]


@parametrize_queries("explode_officers")
def test_officers(result, data_dir):
    expected = [
        {key: parsed[key] for key in ("file_id", "ein", "tax_year")}
        | {"position": position}
        | person
        for parsed in one_by_one.read_parsed_files(data_dir)
        for position, person in enumerate(parsed["people"] or (), start=1)
    ]
    assert_same_rows(result.rows, expected)


@parametrize_queries("return_outcomes")
def test_return_outcomes(result, data_dir):
    classify_return = one_by_one.make_return_classifier(data_dir)
    expected = [
        parsed
        | dict(zip(("outcome", "filing_id"), classify_return(parsed), strict=True))
        for parsed in one_by_one.read_parsed_files(data_dir)
    ]
    assert_same_rows(
        result.rows, drop_columns(expected, "well_formed", "person_groups", "people")
    )
    assert len({row["outcome"] for row in result.rows}) == 8


@parametrize_queries("amended_return_changes")
def test_amended_returns(result, data_dir):
    def get_ein_year(parsed):
        return parsed["ein"], parsed["tax_year"]

    def get_total_comp_by_person(parsed):
        return {
            (p["person_name"], p["title"]): p["compensation"]
            + p["related_comp"]
            + p["other_comp"]
            for p in reversed(parsed["people"])
        }

    valid_returns = [
        p
        for p in one_by_one.read_parsed_files(data_dir)
        if all(get_ein_year(p)) and p["people"]
    ]
    expected = []
    for key, group in groupby(sorted(valid_returns, key=get_ein_year), get_ein_year):
        returns = list(group)
        file_ids = (returns[0]["file_id"], returns[-1]["file_id"])
        original = get_total_comp_by_person(returns[0])
        latest = get_total_comp_by_person(returns[-1])
        for person_key in original | latest:
            change_type = (
                "added"
                if person_key not in original
                else "dropped" if person_key not in latest else "pay_changed"
            )
            if original.get(person_key) != latest.get(person_key):
                expected.append(
                    (
                        *key,
                        *person_key,
                        change_type,
                        *file_ids,
                        original.get(person_key),
                        latest.get(person_key),
                    )
                )
    assert result.tuples == sorted(expected)


@parametrize_queries("stream_personnel")
def test_stream_personnel_matches_batch_load(result, data_dir):
    expected, _ = one_by_one.load_personnel(data_dir)
    assert_same_rows(drop_columns(result.rows, "id"), expected)
    assert_new_ids(result.rows, data_dir)


@parametrize_queries("archive_load_counts")
def test_archive_load_counts(result, data_dir):
    _, counts_by_archive = one_by_one.load_personnel(data_dir)
    counts_by_archive[None] = sum(counts_by_archive.values(), start=Counter())
    expected = []
    for archive_id, counts in counts_by_archive.items():
        personnel_counts = {
            name: counts.pop(name, 0) for name in ("attempted", "inserted")
        }
        bad_archives = counts.pop("bad_archive", 0)
        error_count = sum(counts[outcome] for outcome in MEMBER_ERRORS)
        expected.append(
            {
                "level": "archive" if archive_id else "total",
                "archive_id": archive_id,
                "bad_archives": bad_archives,
                "members": counts.total(),
                "matched": counts["loaded"],
                "skipped": counts.total() - counts["loaded"] - error_count,
                "errored": error_count,
                **personnel_counts,
            }
        )
    assert_same_rows(result.rows, expected)


@parametrize_queries("stream_match_returns")
def test_stream_match_returns(result, data_dir):
    filing_ids_by_key = one_by_one.filing_ids_by_ein_year(data_dir)
    expected = []
    for parsed in one_by_one.read_parsed_files(data_dir):
        if all(key := (parsed["ein"], parsed["tax_year"])):
            matched_ids = filing_ids_by_key.get(key, [])
            expected.append(
                (
                    parsed["file_id"],
                    *key,
                    len(matched_ids),
                    min(matched_ids, default=None),
                )
            )
    assert result.tuples == expected
