"""A small dataset of edge-case rows. All values, including the corrupted cells, are synthetic."""

from __future__ import annotations

import csv
import io
import random

from haulbook.schema import TABLES
from tests.build import day, expense, fuel, load

PLACES = [
    *["Alder, AA", "Birch, BB", "Bravanwick, BQ"] * 4,
    *[
        "birch, bb",
        "Birch, BB ",
        " Birch, BB",
        "Brch, BB",
        "Élan, EE",
        "Elan, EE",
        "🚚 Yard",
        "Ａlder",
        "Z",
        " ",
    ],
    *['Say "when"\r\n\\', None, None],
]
TEXTS = [
    None,
    "",
    " ",
    "lunch",
    "Lunch ",
    "N/A",
    'a "b", c\\',
    "two\nlines",
    "crlf\r\n\r\nend\r",
    "né 👍",
    "long " * 4000,
]
CATEGORIES = [
    "Food",
    "Food",
    "food",
    "Food ",
    "Toll",
    "Maintenance",
    "Fine",
    "Péage",
    "a.b`c",
    "trip_label",
]
DAYS = [
    day("2024-12-27", offset)
    for offset in (0, 1, 2, 3, 5, 7, 8, 9, 40, 64, 90, 91, 92, 211, 280, 365)
]

DATE_CELLS = [
    "2025-02-30",
    "13/1/2025",
    "25-1-1",
    "2025-1",
    "2025-01-01T00:00",
    "2025-01-01\n",
    "0000-01-01",
    "２０２５-01-01",
]
NEAR_ZERO = ["0", "-0.004", "0.0004", "0.0005", "0.5", "-1"]
NEAR_LIMITS = [
    "99.995",
    "999.9996",
    "99999999.994",
    "99999999.995",
    "2147483647.4",
    "2147483647.5",
    "1e30",
]
UNUSUAL_NUMBER_FORMATS = ["+7.", ".5", "1.85E2", "1e-3", " 12.345 ", "007"]
INVALID_NUMBER_CELLS = [
    "$1,480.00",
    "=D7*2",
    "NaN",
    "Infinity",
    "1_000",
    "1d",
    "0x10",
    "\t5",
    "5\n",
    "٣",
    "-",
    ".",
    "1e",
]
NUMBER_CELLS = [
    *NEAR_ZERO,
    *NEAR_LIMITS,
    *UNUSUAL_NUMBER_FORMATS,
    *INVALID_NUMBER_CELLS,
    "",
    None,
    " ",
]
FLAG_CELLS = [
    "TRUE",
    "FALSE",
    " y ",
    "N",
    "t",
    "0",
    "1",
    "Yes",
    "",
    None,
    "FALSE",
    "TRUE",
    "maybe",
    " ",
    "\ttrue",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all seven tables with ties, nulls, duplicates, a skewed load ID, and negative and 64-bit IDs."""
    rng = random.Random(seed)
    stored_tables = _generate_stored_tables(rng)
    sheets = _generate_sheets(rng, **stored_tables)
    return stored_tables | sheets | {"tab_exports": _generate_exports(rng, sheets)}


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    starts = [-(2**40), -20, 2**14 - 9, 2**39 - 9, 2**62]
    return rng.sample(
        [start + offset for start in starts for offset in range(count)], count
    )


def _generate_stored_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def choose_values(*choices):
        return [rng.choice(options) for options in choices]

    load_ids = _generate_ids(rng, 160)
    wait_hours = [None, -1, 0, 1.99, 2, 4, 99.99]
    loads = [
        load(
            load_id,
            *choose_values(
                [0, -50, 100, 100, 100.5, 2500],
                [1, 8, 200],
                DAYS,
                PLACES,
                PLACES,
                [True, False, None],
                wait_hours,
                TEXTS,
            ),
        )
        for load_id in load_ids
    ]
    skewed_load_ids = load_ids[:1] * 50 + load_ids[:100]
    fuel_stops = [
        fuel(
            fuel_id,
            *choose_values(
                skewed_load_ids,
                [0.01, 50, 50.01, 99.5],
                [0.001, 12.5, 12.501],
                DAYS,
                PLACES,
                TEXTS[:-1],
            ),
        )
        for fuel_id in _generate_ids(rng, 200)
    ]
    expenses = [
        expense(
            expense_id,
            *choose_values(
                skewed_load_ids, [0, 12.5, 50], CATEGORIES, DAYS, TEXTS[:5], TEXTS[:-1]
            ),
        )
        for expense_id in _generate_ids(rng, 300)
    ]
    return {
        "loads": [
            *loads,
            load(5000, "99999999.99", 2**31 - 1, dropoff=""),
            load(5001, "99999999.99", dropoff=PLACES[-3]),
        ],
        "fuel_stops": fuel_stops
        + [(5000 + i, *fuel_stops[i % 7][1:]) for i in range(20)],
        "expenses": expenses + [(5000 + i, *expenses[i % 7][1:]) for i in range(20)],
    }


def _generate_sheets(
    rng: random.Random, loads, fuel_stops, expenses
) -> dict[str, list[tuple]]:
    trips = {row[0]: (row[1], row[3]) for row in loads}

    def make_date_cell(value):
        variants = [
            str(value),
            f"{value.month}/{value.day}/{value.year}",
            f" {value.year}-{value.month}-{value.day} ",
        ]
        return rng.choice(variants if rng.random() < 0.92 else [*DATE_CELLS, ""])

    def make_number_cell(value):
        return (
            rng.choice(NUMBER_CELLS)
            if value is None or rng.random() < 0.15
            else str(value)
        )

    def make_text_cell(value):
        return value if rng.random() < 0.95 else "🚚" * rng.choice([100, 101, 255, 256])

    def make_trip_cell(load_id):
        load_date, dropoff = trips[load_id]
        key = f"{load_date} to {dropoff}"
        corrupted_keys = [
            key.upper(),
            f" {key}",
            key[:-1],
            f"{key}x",
            f"{day(load_date, rng.randint(-3, 3))} to {dropoff}",
            dropoff,
            "",
            None,
        ]
        return key if rng.random() < 0.7 else rng.choice(corrupted_keys)

    rows_by_sheet = {
        "load_sheet": [
            (
                make_date_cell(load_date),
                make_text_cell(pickup),
                dropoff,
                make_number_cell(miles),
                make_number_cell(revenue),
                rng.choice(FLAG_CELLS),
                make_number_cell(wait),
                notes,
            )
            for _, load_date, pickup, dropoff, miles, revenue, _, wait, notes in loads
            + loads[:1] * 5
        ]
        + [
            (str(day("2026-01-01", offset)), "Z", "Alder, AA", "5", "9", "", "", "")
            for offset in range(9)
        ],
        "fuel_sheet": [
            (
                make_trip_cell(load_id),
                make_date_cell(stop_date),
                make_number_cell(gallons),
                make_number_cell(cost),
                make_text_cell(station),
                notes,
            )
            for _, load_id, stop_date, gallons, cost, station, notes in fuel_stops
        ],
        "expense_sheet": [
            (
                make_trip_cell(load_id),
                make_date_cell(expense_date),
                make_text_cell(category),
                make_number_cell(amount),
                description,
                notes,
            )
            for _, load_id, expense_date, category, amount, description, notes in expenses
            if expense_date.year > 2024
        ],
    }
    sheets = {}
    for name, rows in rows_by_sheet.items():
        num_columns = len(rows[0])
        rows = (
            rows
            + rows[:30]
            + [
                ("",) * num_columns,
                (None,) * num_columns,
                ("",) * (num_columns - 1) + (" ",),
            ]
        )
        sheets[name] = [
            (sheet_row, *row)
            for sheet_row, row in zip(_generate_ids(rng, len(rows)), rows)
        ]
    return sheets


def _generate_exports(
    rng: random.Random, sheets: dict[str, list[tuple]]
) -> list[tuple]:
    files = []
    for spec in TABLES:
        header = list(spec.headers.values())
        rows = [row[1:] for row in sheets[spec.sheet]]
        files += [
            (spec.tab, _generate_csv_text(rng, header, rows[start : start + 40]))
            for start in range(0, len(rows), 40)
        ]
        files += [
            (
                spec.tab,
                _generate_csv_text(
                    rng, [name.lower() for name in header[:2]] + header[2:], rows[:3]
                ),
            ),
            (spec.tab, ",".join(header)),
            (spec.tab.lower(), _generate_csv_text(rng, header, rows[:3])),
        ]
    files.append(("", 'a,,a\n \n,,,,\n""\n1\n'))
    exports = [
        (export_id, *file)
        for export_id, file in zip(_generate_ids(rng, len(files)), files)
    ]
    return exports + exports[:2] * 2


def _generate_csv_text(rng: random.Random, header: list[str], rows: list[tuple]) -> str:
    column_order = rng.sample(range(len(header)), len(header))
    extra_headers = rng.choice([[], ['Checked, "by"\noffice'], [header[0]]])
    line_ending = rng.choice(["\n", "\r\n", "\r\n\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    records = []
    for row, extra_cells in [
        (header, extra_headers),
        *((row, ["?"] * len(extra_headers)) for row in rows),
    ]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(
            [row[position] for position in column_order] + extra_cells
        )
        records.append(buffer.getvalue().removesuffix("\r\n").rstrip(",") or ",")
    return (
        rng.choice(["", "\ufeff", "\ufeff\n"])
        + line_ending.join(records)
        + rng.choice(["", line_ending])
    )
