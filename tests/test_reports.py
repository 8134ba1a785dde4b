"""Tests for search, profiles and identity resolution against manually verified rows."""

import random
from decimal import Decimal
from itertools import combinations

import pytest

from exemptlake.analytics.identities import resolve_person_identities
from exemptlake.plans.landing import filing_restatements
from exemptlake.reports.profiles import analyst_briefs, organization_profiles
from exemptlake.reports.search import SearchFilters, search_organizations
from exemptlake.schema import FILINGS, ORGANIZATIONS, PERSONNEL
from tests.builders import document, filing, organization, person
from tests.support import collect_column


@pytest.fixture
def core_tables(warehouse_with):
    warehouse = warehouse_with(
        organizations=[
            organization("A", "St. Mary Hospital"),
            organization("B", "100% Care_Fund", state="CA", ntee_code="F30"),
            organization("C", "No Filings"),
        ],
        filings=[
            filing(1, "A", "202012", 16_000_000, 13_700_000, noemployees=0),
            filing(2, "A", "202212", 20_000_000, noemployees=1_200),
            filing(3, "A", "202312", 9_000_000, None),
            filing(4, "B", "202306", 10_000_000),
            filing(5, "B", "202312", 30_000_000),
        ],
        personnel=[
            person(1, "A", 2020, "PAT LEE", 100_000),
            person(2, "A", 2022, "PAT LEE", 125_000),
            person(3, "A", 2022, "PAT LEE", 0, "TRUSTEE"),
            person(4, "A", 2022, "SAM ROE", 80_000, None),
        ],
    )
    return [warehouse.read(table) for table in (ORGANIZATIONS, FILINGS, PERSONNEL)]


@pytest.mark.parametrize(
    ("filters", "millions"),
    [
        (SearchFilters(state="", text="", rev_max=0), [30, 20, 10]),
        (SearchFilters(year=2020), []),
        (SearchFilters(year=2022), [20]),
        (SearchFilters(rev_max=17_000_000), [10]),
        (SearchFilters(rev_min=0), [30, 10, 9]),
        (SearchFilters(state="ca"), []),
        (SearchFilters(state="CA", ntee="F"), [30, 10]),
        (SearchFilters(text="ST__\\m"), [20]),
        (SearchFilters(text="\\%"), [30, 10]),
    ],
)
def test_search_filters(core_tables, filters, millions):
    results_df = search_organizations(*core_tables[:2], filters)
    assert collect_column(results_df, "totrevenue", order="position") == [
        m * 10**6 for m in millions
    ]


def test_profile_paginates_roster_and_falls_back_to_latest_filing(core_tables):
    profiles_df = organization_profiles(*core_tables, year=2022, page_size=2)
    first_page, second_page, other_org = profiles_df.orderBy(
        "ein", "roster_page"
    ).collect()
    assert first_page.org == ("A", "St. Mary Hospital", "Peoria", "IL", "E22")
    assert [entry.filing_id for entry in first_page.filings] == [3, 2, 1]
    assert first_page.active_filing == first_page.filings[1]
    roster = [
        (p.total_comp, p.comp_change_pct)
        for p in first_page.personnel + second_page.personnel
    ]
    assert roster == [(125_000, Decimal(25)), (80_000, None), (0, Decimal(-100))]
    assert (
        other_org.active_year,
        other_org.active_filing.filing_id,
        other_org.personnel,
    ) == (2022, 5, [])


def test_analyst_brief_uses_given_year_and_template(core_tables):
    template = "100% of {identity}\n{finances}\n{people}"
    brief = collect_column(
        analyst_briefs(*core_tables, 2022, template), "brief", order="ein"
    )[0]
    assert brief.splitlines() == [
        "100% of St. Mary Hospital (EIN: A, NTEE: E22, Peoria, IL)",
        "2020: Revenue $16.0M, Surplus $2.3M, Margin 14.4%, Employees N/A",
        "2022: Revenue $20.0M, Surplus $1.0M, Margin 5.0%, Employees 1200",
        "2023: Revenue $9.0M, Surplus —, Margin N/A, Employees N/A",
        "2022 | PAT LEE | CEO | Total: $125K | YoY: +25.0%",
        "2022 | SAM ROE | null | Total: $80K",
    ]


def test_name_variants_resolve_to_same_identity(warehouse_with):
    # Each inner list holds one synthetic person's records as (EIN, year, name variant).
    people = [
        [
            ("A", 2019, "Pat O'Neil"),
            ("A", 2020, "PAT  Q. ONEIL, M.D."),
            ("A", 2021, "Dr. Pat R O’Neil Jr., Ph.D."),
            ("B", 2021, "pat oneil"),
        ],
        [("A", 2020, "Zoë de Vries"), ("A", 2021, "ZOË Å VRIES RN")],
        [("A", 2020, "Kim Do"), ("A", 2021, "Kim Do, DO")],
        [("A", 2020, "Sam A Roe"), ("A", 2021, "Sam A. Roe MD")],
        [("A", 2020, "Sam B Roe")],
        [("A", 2020, "Max Fir III"), ("A", 2021, "Max Fir")],
        [("A", 2020, "Lee Ash Jr")],
        [("A", 2020, "Lee Ash Sr")],
        *([(ein, 2020, "Jo Common"), (ein, 2021, f"Jo {ein} Common")] for ein in "ABC"),
        [("A", 2020, "John A Smith"), ("C", 2021, "Smith, John A.")],
        [("B", 2020, "John B Smith")],
        [("A", 2020, "Ray Elm Sr")],
        [("A", 2021, "Ray Elm Jr"), ("A", 2022, "Elm Jr., Ray, MD")],
        [("A", 2020, "Oak, Ann"), ("A", 2021, "Ann Oak")],
        [("B", 2025, "Ann Oak")],
        [("A", 2020, name) for name in ("VACANT", "Name Withheld", " ", None)],
    ]
    rows = [
        person(10 * person_idx + record_idx, *record, pay=100 + record_idx)
        for person_idx, records in enumerate(people)
        for record_idx, record in enumerate(records)
    ]
    personnel_df = warehouse_with(personnel=rows).read(PERSONNEL)
    resolved = sorted(resolve_person_identities(personnel_df).collect())
    identities = {(row.personnel_id // 10, row.person_id) for row in resolved}
    assert (
        len(identities)
        == len({person_id for _, person_id in identities})
        == len(people)
    )
    assert resolved[-1].person_id is None
    assert [row.prior_total_comp for row in resolved[:4]] == [None, 100, 101, None]


def test_person_id_is_stable_when_organizations_are_added(warehouse_with):
    rows = [person(i, str(i), 2020 + i // 12, "Pat Lee", 1) for i in range(30)]
    personnel_df = warehouse_with(personnel=rows).read(PERSONNEL)
    ids = [
        set(
            collect_column(
                resolve_person_identities(personnel_df.filter(f"id < {num_orgs}")),
                "person_id",
            )
        )
        for num_orgs in (12, 30)
    ]
    assert ids[0] == ids[1] and len(ids[0]) == 1


def test_identity_resolution_precision_and_recall_with_shared_names(warehouse_with):
    # 300 synthetic people share 200 names. Each changes organization once, and the middle
    # initial is often missing.
    rng, rows = random.Random(0), []
    for person_idx in range(300):
        initial = rng.choice("ABCDEFGHJKLMNPRSTW")
        for year_offset in range(4):
            name = f"Pat {initial if rng.random() < 0.7 else ''} Name{person_idx % 200}"
            rows.append(
                person(
                    4 * person_idx + year_offset,
                    f"{person_idx}-{year_offset // 2}",
                    2020 + year_offset,
                    name,
                    1,
                )
            )
    resolved_df = resolve_person_identities(
        warehouse_with(personnel=rows).read(PERSONNEL)
    )
    ids = collect_column(resolved_df, "person_id", order="personnel_id")
    is_true_match = [
        a // 4 == b // 4
        for a, b in combinations(range(len(ids)), 2)
        if ids[a] == ids[b]
    ]
    assert sum(is_true_match) > 0.93 * 300 * 6 and sum(is_true_match) > 0.93 * len(
        is_true_match
    )


def test_restatements_require_two_valid_documents(spark, tables):
    def build_document(fetch_id, ein, *revenues, invalid=False):
        filings = [{"tax_prd": 202212, "totrevenue": revenue} for revenue in revenues]
        return document(fetch_id, ein, filings + [{"tax_prd": "ABCD12"}] * invalid)

    documents = [
        build_document(1, "A", 1, 2),
        build_document(2, "B", 1),
        build_document(3, "B", 2, invalid=True),
    ]
    documents += [
        build_document(4, "C", 1, 2),
        build_document(5, "C", 1, 2),
        build_document(6, "D", 1, 2),
        build_document(7, "D", 3),
    ]
    restatements_df = filing_restatements(spark, tables(org_documents=documents))
    assert restatements_df.collect() == [("D", "202212", "totrevenue", 2, 3, 6, 7)]
