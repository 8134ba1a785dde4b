"""End-to-end CLI tests, from ingesting the landing zone to generating reports."""

import csv
import json

import pytest

from exemptlake import Warehouse
from exemptlake.cli import main
from exemptlake.streaming.snapshots import LATEST_FILINGS
from tests.builders import archive, document, officer, search_page, xml_return

EIN = "010000001"


def test_commands_build_warehouse_and_generate_reports(spark, tables, tmp_path, capsys):
    financials = {
        "totrevenue": 2e7,
        "totfuncexpns": 19e6,
        "compnsatncurrofcr": 9e4,
        "royaltsinc": 77,
    }
    landing_dir = tables(
        search_pages=[
            search_page(1, 0, [{"ein": int(EIN), "name": "Test Clinic", "state": "IL"}])
        ],
        org_documents=[document(1, EIN, [{"tax_prd": 202212, **financials}])],
        return_archives=[
            archive(1, 2023, [xml_return(EIN, 2022, officer("Pat A", "90000"))])
        ],
    )

    def run(*arguments):
        path_options = ("--warehouse", tmp_path / "warehouse", "--landing", landing_dir)
        main([str(argument) for argument in (*path_options, *arguments)])
        return capsys.readouterr().out

    run("ingest", "--state", "il")
    assert EIN in run("worklist")
    run("enrich", "--limit", 5)
    run("backfill")
    run("load-personnel", "--years", 2023)
    run("analyze", "tests.analysts:STEADY")
    run("stream", "latest-filings", "--state-partitions", 2)
    assert (
        Warehouse(spark, tmp_path / "warehouse").read(LATEST_FILINGS).first().ein == EIN
    )
    run("compact")

    run("export", tmp_path / "csv", "--single-file")
    (part_file,) = tmp_path.glob("csv/*.csv")
    (row,) = csv.DictReader(part_file.read_text().splitlines())
    assert len(row) == 32
    assert (row["ein"], row["margin_pct"], row["is_paid"]) == (EIN, "5.00", "True")

    run("profile", EIN, "--output", tmp_path / "profile")
    profile_json = "".join(
        part_file.read_text() for part_file in tmp_path.glob("profile/*.json")
    )
    assert json.loads(profile_json)["personnel"][0]["person_name"] == "Pat A"
    assert "Test Clinic" in run("search", "--text", "clinic", "--state", "IL")
    assert "Total: $90K" in run("brief", EIN)
    assert "$20.0M" in run("query", "summary_cards")
    assert "77 Stable." in run(
        "sql",
        "SELECT royaltsinc || ' ' || outlook FROM v_latest_filings JOIN filings USING (ein)",
    )

    run("publish", tmp_path / "published")
    assert len(list(tmp_path.glob("published/*/tax_prd_yr=2022"))) == 1
    assert run("delete", "--filings", "tax_prd_yr = 2022").count("cascade") == 2
    assert "foreign_key" in run("check")


def test_rejects_nonexistent_landing_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="no folder"):
        main(
            [
                "--warehouse",
                str(tmp_path),
                "--landing",
                str(tmp_path / "typo"),
                "ingest",
            ]
        )
