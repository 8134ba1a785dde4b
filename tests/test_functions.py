"""Tests for column expressions against manually verified values."""

import json
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit, sort_array, try_variant_get

from exemptlake.functions import display, finance, json_values, pay, text, titles
from exemptlake.functions.json_parsing import with_parsed_json


@pytest.fixture
def check(spark):
    """Assert that an expression over the column ``v`` maps each key of ``cases`` to its value."""

    def assert_expression(expression, cases, as_json=False):
        df = spark.createDataFrame(pa.table({"v": list(cases)}))
        if as_json:
            df = with_parsed_json(df.toDF("text"), "v", "text")
        results = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_expression


def test_normalize_ein_pads_without_truncating(check):
    cases = {
        "10000001": "010000001",
        " 36-0000002\n": "360000002",
        "000000000007": "000000007",
        "0": "000000000",
        "123456789012345678901": "123456789012345678901",
    }
    check(
        text.normalize_ein("v"),
        cases | dict.fromkeys(["", "-", "+1", "1 2", "1.0", "١٢", None]),
    )


def test_normalize_text_lowercases_and_collapses_spaces(check):
    check(
        text.normalize_text("v"),
        {"  ZOË   A  B ": "zoë a b", "A\tB": "a\tb", "  ": "", None: None},
    )


def test_trigrams_respect_word_boundaries(check):
    cases = {
        "Ab, a!": ["  a", " a ", " ab", "ab "],
        "-𠀋é": ["  𠀋", " 𠀋é", "𠀋é "],
        "?!": [],
        "": [],
        None: None,
    }
    check(sort_array(text.trigrams("v")), cases)


def test_percent_of_is_exact_and_rounds_half_away_from_zero(check):
    cases = {
        (23, 160): Decimal("14.38"),
        (-201, 20_000): Decimal("-1.01"),
        (1, -3): Decimal("-33.33"),
        (2**63 - 1, 1): Decimal(100 * (2**63 - 1)),
        (5 * 10**9, 10**14 + 1): Decimal(0),
        (1, 0): None,
        (None, 1): None,
    }
    check(finance.percent_of(col("v")[0], col("v")[1]), cases)


def test_total_comp_requires_all_amounts_only_in_strict_mode(spark):
    df = spark.sql("""
        SELECT * FROM VALUES (1L, 2L, 3L), (1, NULL, 3), (NULL, 2, 3), (9223372036854775807, 1, 0)
        AS pay(compensation, related_comp, other_comp)""")
    totals = df.select(pay.total_comp(), pay.total_comp(strict=True)).collect()
    assert totals == [(6, 6), (4, None), (None, None), (None, None)]


def test_currency_and_count_formatting(check):
    cases = {
        None: "—",
        0: "$0",
        -999: "-$999",
        1_499: "$1K",
        2_500: "$3K",
        999_999: "$1000K",
        1_150_000: "$1.1M",
        1_250_000: "$1.3M",
        999_999_999: "$1000.0M",
        -2_500_000_000: "-$2.5B",
        -(2**63): "-$9223372036.9B",
    }
    check(display.format_currency("v"), cases)
    check(display.format_count("v"), {None: "—", 0: "0", -1_234_567: "-1,234,567"})


def test_format_percent_rounds_exact_double_value(check):
    def format_expected(value):
        rounded = Decimal(float(value)).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return f"{'+' if value > 0 else ''}{rounded}%"

    values = [
        Decimal(n).scaleb(-2)
        for n in [*range(-3_000, 3_000), *range(10**9, 10**9 + 200)]
    ]
    check(
        display.format_percent("v", signed=True),
        {value: format_expected(value) for value in values},
    )


def test_json_parsing_rejects_malformed_input_and_allows_duplicate_keys(check):
    malformed = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
        "{'a': 1}",
        "",
        None,
    ]
    malformed += [
        '{"a": 1},"x":1',
        '{"a": 1}}]',
        '{"a": 1}}]garbage',
        '{"a": 1}]',
        '{"a": 1},"x"]',
    ]
    cases = {
        ' {"a": 1}\n': 1,
        '{"a": 1, "a": 2}': 2,
        '[{"a": 1}]': None,
    } | dict.fromkeys(malformed)
    check(try_variant_get("v", "$.a", "int"), cases, as_json=True)


def test_json_validation_matches_standard_library(check):
    def is_json(candidate):
        try:
            json.loads(candidate)
        except ValueError:
            return False
        return True

    rng = random.Random(0)
    tokens = [*'{}[],:" 01-.e\\\n', '"a"', '{"a":1}', "[1]", "null", "true", "}]"]
    samples = {"".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(20_000)}
    check(
        col("v").isNotNull(),
        {sample: is_json(sample) for sample in samples},
        as_json=True,
    )


def test_json_parsing_accepts_very_long_values(spark):
    long_string = """concat('"', repeat('x', 20000001), '"')"""
    values = ["repeat('9', 1001)", long_string, "repeat('x', 2000)"]
    values_df = spark.range(1).selectExpr(
        f"explode(array({', '.join(values)})) AS value"
    )
    document = concat(lit('{"a": 1.5, "b": '), "value", lit("}"))
    parsed_df = with_parsed_json(
        values_df, "v", document, as_type="struct<a: double, b: string>"
    )
    expected = [(1.5, 1001), (1.5, 20_000_001), (None, None)]
    assert parsed_df.selectExpr("v.a", "length(v.b)").collect() == expected


def test_classify_role_matches_manual_labels(check):
    titles_by_role = {
        "chief_executive": ["Exec Director", "EXEC. DIR.", "President & C.E.O."],
        "department_head": [
            "Director of Nursing",
            "Pharmacy Director",
            "Deputy Exec Director",
        ],
        "vice_president": ["Vice-President", "Vice Pres.", "SVP, Surgery", "V.P."],
        "president": ["President", "PRES"],
        "finance": ["CFO, Treasurer", "Director of Finance", "VP Finance"],
        "medical_lead": ["Medical Director", "Chief Nursing Officer"],
        "board": [
            "Director",
            "Secretary/Treasurer",
            "Finance Committee Chair",
            "BOARD  MEMBER",
        ],
        "clinician": ["Nurse Practitioner", "Physician Assistant"],
        "former": ["Past Chair", "CEO (thru 6/22)"],
        "other": ["Assistant to the CEO", "Executive Assistant", "", None],
    }
    check(
        titles.classify_role("v"),
        {
            title: role
            for role, examples in titles_by_role.items()
            for title in examples
        },
    )


def test_amounts_are_parsed_as_doubles_and_truncated(check):
    cases = {
        '"1.5e3"': 1500,
        '" -82.9 "': -82,
        "82.9": 82,
        "true": 1,
        '"+.5"': 0,
        '"7."': 7,
    }
    invalid = [
        '"4,100"',
        '"12d"',
        '"NaN"',
        '"0x1p3"',
        '"true"',
        '""',
        "null",
        "[1]",
        str(2**63),
    ]
    amount = json_values.truncate_to_integer(json_values.coerce_amount("v"), "bigint")
    check(amount, cases | dict.fromkeys(invalid), as_json=True)


def test_coerce_int_accepts_fractional_numbers_but_not_fractional_strings(check):
    cases = {
        "12.7": 12,
        '"12.7"': None,
        '" +12 "': 12,
        "false": 0,
        "32767.9": 32767,
        "32768": None,
    }
    check(
        json_values.truncate_to_integer(json_values.coerce_int("v"), "smallint"),
        cases,
        as_json=True,
    )


def test_string_coercion_depends_on_json_type(check):
    cases = {
        "0": "",
        '"0"': "0",
        "false": "",
        '"false"': "false",
        "null": "",
        "-3": "-3",
        None: "",
    }
    check(json_values.coerce_text("v"), cases, as_json=True)
    cases = {
        "0": "0",
        '" a"': " a",
        "1" * 25: "1" * 25,
        "2.0": None,
        "true": None,
        "{}": None,
    }
    check(json_values.to_string_or_digits("v"), cases, as_json=True)
