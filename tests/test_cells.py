"""Test parsing and validation of individual cells. The corrupted cells are synthetic."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from haulbook.functions.numbers import divide_half_even
from haulbook.ingest.rows import validate_rows, clean_blanks
from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS
from tests.build import day, create_df, money
from tests.compare import collect_sorted_rows


def build_invalid_cases(rule, *cells):
    return [(cell, None, rule) for cell in cells]


CASES = {
    (LOADS, "load_date"): [
        *[
            (cell, day("2024-02-09"), None)
            for cell in ("2024-02-09", "2024-2-9", " 2/9/2024 ", "02/09/2024")
        ],
        ("1582-10-10", day("1582-10-10"), None),
        ("1/1/0001", day("0001-01-01"), None),
        *build_invalid_cases("required", "", None),
        *build_invalid_cases(
            "unreadable",
            " ",
            "2025-02-29",
            "14/1/2025",
            "1/2/25",
            "2025-01-02 03:04",
            "2025-1-2\n",
            "0000-1-1",
        ),
    ],
    (LOADS, "total_miles"): [
        ("12.5", 13, None),
        ("1E3", 1000, None),
        ("2147483647.49", 2**31 - 1, None),
        ("0.49", 0, "range"),
        ("-2.5", -3, "range"),
        *build_invalid_cases("size", "2147483647.5", "3000000000"),
        *build_invalid_cases("unreadable", "612 mi", "1,000", "１２"),
    ],
    (LOADS, "revenue"): [
        *[
            (cell, money("1.01"), None)
            for cell in ("1.005", " +1.01 ", ".101e1", "0" * 60 + "1.01", "101.e-2")
        ],
        *[
            (cell, 0, None)
            for cell in ("0e999", "1e-999999999", "1e-99999999999", "0.004" + "9" * 60)
        ],
        ("-1.005", money("-1.01"), None),
        *build_invalid_cases(
            "size", "99999999.995", "1e2147483647", "1e99999999999", "9" * 400
        ),
        *build_invalid_cases(
            "unreadable",
            "$5",
            "=D7*2",
            "N/A",
            "NaN",
            "Infinity",
            "1f",
            "1e",
            ".",
            "\t1",
            "1" * 20000 + "x",
        ),
    ],
    (LOADS, "is_drop_and_hook"): [
        *[(cell, True, None) for cell in ("TRUE", " t", "Yes", "Y", "1")],
        *[(cell, False, None) for cell in ("False", "F", "no ", "n", "0", "", None)],
        *build_invalid_cases("unreadable", "maybe", " ", "1.0", "true\n"),
    ],
    (LOADS, "wait_time_hours"): [
        ("", 0, None),
        ("-0.5", money(-0.5), None),
        *build_invalid_cases("size", "99.995"),
        *build_invalid_cases("unreadable", "1:30", " "),
    ],
    (FUEL_STOPS, "gallons"): [
        ("0.0005", money(0.001), None),
        ("0.0004", 0, "range"),
        *build_invalid_cases("size", "999.9996"),
    ],
    (EXPENSES, "amount"): [
        ("-0.004", 0, None),
        ("-0.005", money(-0.01), "range"),
        *build_invalid_cases("required", ""),
    ],
    (EXPENSES, "category"): [
        *[(cell, cell, None) for cell in (" ", "N/A", "🚚" * 100)],
        ("x" * 100 + " ", "x" * 100 + " ", "size"),
        *build_invalid_cases("required", ""),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("spec, column", CASES, ids=[column for _, column in CASES])
def test_parses_cells_and_reports_violated_rules(spark, configure, spec, column, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CASES[spec, column]
    rows = [
        (index, *(case[0] if name == column else "x" for name in spec.headers))
        for index, case in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        validate_rows(create_df(spark, spec.sheet, rows), spec),
        "sheet_row",
        column,
        f"rules.{column}",
    )
    assert [(cases[index][0], value, rule) for index, value, rule in actual] == cases


def test_clean_blanks_preserves_whitespace_and_is_idempotent(spark):
    sheet = create_df(
        spark,
        "expense_sheet",
        [(1, *[""] * 6), (2, *[None] * 6), (3, "", None, "", "", "", " ")],
    )
    cleaned = clean_blanks(sheet, EXPENSES)
    assert (
        collect_sorted_rows(cleaned)
        == collect_sorted_rows(clean_blanks(cleaned, EXPENSES))
        == [(3, *[None] * 5, " ")]
    )


@pytest.mark.parametrize("places", [1, 2])
def test_divide_half_even_matches_exact_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (rng.randint(-3000, 3000), rng.choice([1, 2, 3, 4, 8, 10, 40]))
        for _ in range(500)
    ]
    pairs += [
        (10**27 + 1, 2),
        (10**9 + 1, 2 * 10**9),
        (10**9, 2 * 10**9),
        (3 * 10**9 - 1, 2 * 10**9),
        (5, 0),
    ]
    rows = [
        (index, Decimal(f"{cents}e-2"), divisor)
        for index, (cents, divisor) in enumerate(pairs)
    ]
    operands_df = create_df(
        spark, "number int, amount decimal(38,2), divisor bigint", rows
    )
    actual = collect_sorted_rows(
        operands_df.select("number", divide_half_even("amount", "divisor", places))
    )
    expected = [
        round(Fraction(cents, 100 * divisor), places) if divisor else None
        for cents, divisor in pairs
    ]
    assert [quotient for _, quotient in actual] == expected
