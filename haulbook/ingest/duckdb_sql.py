"""DuckDB SQL reference implementations of the reload steps, used by the tests to verify the Spark results."""

from haulbook.schema import EXPENSES, FUEL_STOPS, LOADS, TABLES, Field, TableSpec

_NUMBER_PATTERN = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"


def _parse_field_sql(field: Field) -> str:
    cell = f"{field.name}_cell"
    sql_type = field.dtype.simpleString()
    trimmed = f"trim({cell}, ' ')"
    if field.is_text:
        return cell
    if sql_type == "date":
        return rf"""CASE
            WHEN regexp_full_match({trimmed}, '0000-.*|.*/0000') THEN NULL
            WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({trimmed}, '%Y-%m-%d')::DATE
            WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')::DATE END"""
    if sql_type == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('true', 't', 'yes', 'y', '1') THEN true
            WHEN {cell} IS NULL OR lower({trimmed}) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
    return f"""CASE WHEN {cell} IS NULL THEN {field.default or "NULL"}::{sql_type}
        WHEN regexp_full_match({cell}, {_NUMBER_PATTERN}) THEN try_cast(round(try_cast({trimmed} AS DECIMAL(38,18)),
            {getattr(field.dtype, "scale", 0)}) AS {sql_type}) END"""


def _rule(field: Field) -> str:
    cell = f"{field.name}_cell"
    is_number = (
        f"regexp_full_match({cell}, {_NUMBER_PATTERN})" if field.is_number else "false"
    )
    return f"""CASE
        WHEN {cell} IS NOT NULL AND {field.name} IS NULL AND NOT {is_number} THEN 'unreadable'
        WHEN {cell} IS NULL AND {field.required} THEN 'required'
        WHEN {cell} IS NOT NULL AND {field.name} IS NULL OR length({cell}) > {field.max_length or "NULL"} THEN 'size'
        WHEN NOT ({f"{field.name} {field.bound}" if field.bound else "true"}) THEN 'range' END"""


def _build_validation_cte(spec: TableSpec) -> str:
    trip_expr = "nullif(trip, '')" if spec.is_receipt else "NULL::VARCHAR"
    cell_exprs = ", ".join(
        f"nullif({name}, '') AS {name}_cell" for name in spec.value_columns
    )
    return f"""checked_{spec.name} AS (
    SELECT *, coalesce({", ".join(f"{name}_rule" for name in spec.value_columns)}) IS NULL AS is_valid FROM (
        SELECT *, {", ".join(f"{_rule(field)} AS {field.name}_rule" for field in spec.fields)} FROM (
            SELECT *, {", ".join(f"{_parse_field_sql(field)} AS {field.name}" for field in spec.fields)} FROM (
                SELECT sheet_row, {trip_expr} AS trip, {cell_exprs} FROM {spec.sheet}
                WHERE concat({", ".join(spec.headers)}) != ''
    )))
)"""


def _build_link_cte(spec: TableSpec) -> str:
    return f"""new_{spec.name} AS (
    SELECT row_number() OVER (ORDER BY sheet_row) AS {spec.id_column}, sheet_row, {", ".join(spec.columns[1:])}
    FROM checked_{spec.name} JOIN trip_keys ON trip = trip_key WHERE is_valid
)"""


TRIP_KEY = "strftime(load_date, '%Y-%m-%d') || ' to ' || dropoff_location"
LOAD_VALUES = ", ".join(LOADS.value_columns)
IS_LINKED = "coalesce(trip IN (SELECT trip_key FROM trip_keys), false)"

RELOAD_CTES = f"""{", ".join(map(_build_validation_cte, TABLES))},
new_loads AS (
    SELECT row_number() OVER (ORDER BY sheet_row) AS load_id, sheet_row, {LOAD_VALUES} FROM checked_loads WHERE is_valid
), trip_keys AS (
    SELECT {TRIP_KEY} AS trip_key, max(load_id) AS load_id, count(*) AS load_count
    FROM new_loads WHERE dropoff_location IS NOT NULL GROUP BY 1
), {_build_link_cte(FUEL_STOPS)}, {_build_link_cte(EXPENSES)}"""

CLEAN_BLANKS = f"""
SELECT sheet_row, {", ".join(f"nullif({name}, '') AS {name}" for name in EXPENSES.headers)}
FROM expense_sheet WHERE concat({", ".join(EXPENSES.headers)}) != ''
"""

COERCE_TYPES = f"WITH {RELOAD_CTES} SELECT sheet_row, {LOAD_VALUES} FROM checked_loads"

ASSIGN_IDS = f"WITH {RELOAD_CTES} SELECT * FROM new_loads"

TRIP_KEY_MAP = f"WITH {RELOAD_CTES} SELECT * FROM trip_keys"

LINK_FUEL = f"WITH {RELOAD_CTES} SELECT * FROM new_fuel_stops"

LINK_EXPENSES = f"WITH {RELOAD_CTES} SELECT * FROM new_expenses"

ORPHAN_ROWS = f"""WITH {RELOAD_CTES}
SELECT *, if(trip IS NULL, 'blank_trip', 'unknown_trip') AS reason FROM (
    SELECT 'FUEL' AS tab, sheet_row, trip FROM checked_fuel_stops
    UNION ALL SELECT 'EXPENSES', sheet_row, trip FROM checked_expenses
) WHERE NOT {IS_LINKED}
"""

VIOLATIONS_SELECT = " UNION ALL ".join(
    f"""SELECT '{spec.tab}' AS tab, sheet_row, '{name}' AS column_name, {name}_cell AS cell, {name}_rule AS rule
    FROM checked_{spec.name}
    WHERE {name}_rule = 'unreadable' OR {name}_rule IS NOT NULL AND {IS_LINKED if spec.is_receipt else "true"}"""
    for spec in TABLES
    for name in spec.value_columns
)

ROW_VIOLATIONS = f"WITH {RELOAD_CTES} {VIOLATIONS_SELECT}"

INGEST_AUDIT = f"WITH {RELOAD_CTES} " + " UNION ALL ".join(
    f"""SELECT '{spec.tab}' AS tab,
        (SELECT count(*) FROM {spec.sheet}) AS rows_read,
        (SELECT count(*) FROM {spec.sheet}) - count(*) AS rows_blank,
        count(*) FILTER (NOT is_placed) AS rows_orphaned,
        count(*) FILTER (is_placed AND NOT is_valid) AS rows_invalid,
        count(*) FILTER (is_placed AND is_valid) AS rows_loaded,
        count(DISTINCT {"trip" if spec.is_receipt else TRIP_KEY}) FILTER (is_placed AND is_valid) AS distinct_trips
    FROM (SELECT *, {IS_LINKED if spec.is_receipt else "true"} AS is_placed FROM checked_{spec.name})"""
    for spec in TABLES
)

LATEST_VERSION_CTES = f"""{RELOAD_CTES}, stored AS (
    SELECT *, {TRIP_KEY} AS trip_key FROM loads WHERE dropoff_location IS NOT NULL
    QUALIFY load_id = max(load_id) OVER (PARTITION BY trip_key)
), typed AS (
    SELECT * EXCLUDE (load_id), {TRIP_KEY} AS trip_key FROM new_loads WHERE dropoff_location IS NOT NULL
    QUALIFY sheet_row = max(sheet_row) OVER (PARTITION BY trip_key)
)"""

_COMPARED_COLUMNS = (
    "pickup_location",
    "total_miles",
    "revenue",
    "is_drop_and_hook",
    "wait_time_hours",
    "notes",
)
_CHANGED_COLUMNS_EXPR = " || ".join(
    f"if(stored.{name} IS DISTINCT FROM typed.{name}, ['{name}'], [])"
    for name in _COMPARED_COLUMNS
)

DIFF_SELECT = f"""
SELECT trip_key,
    CASE WHEN load_id IS NULL THEN 'added' WHEN sheet_row IS NULL THEN 'removed' ELSE 'changed' END AS change,
    load_id, sheet_row, if(change = 'changed', {_CHANGED_COLUMNS_EXPR}, []) AS changed_columns
FROM stored FULL JOIN typed USING (trip_key)
WHERE change != 'changed' OR len(changed_columns) > 0
"""

RELOAD_DIFF = f"WITH {LATEST_VERSION_CTES} {DIFF_SELECT}"

# DuckDB's levenshtein counts bytes, so it is only a prefilter; edit distance <= 1 is then checked on code points.
ORPHAN_TRIP_SUGGESTIONS = rf"""WITH {RELOAD_CTES}, orphans AS (
    SELECT trip, count(*) AS receipt_count, lower(trim(trip, ' ')) AS text
    FROM (SELECT trip FROM fuel_sheet UNION ALL SELECT trip FROM expense_sheet)
    WHERE trip != '' AND NOT {IS_LINKED} GROUP BY trip
), pairs AS (
    SELECT trip, {TRIP_KEY} AS suggested_key, sheet_row, abs(shift)::INT AS day_gap,
        text[15:] AS typed, lower(trim(dropoff_location, ' ')) AS known
    FROM (
        SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift FROM orphans WHERE regexp_matches(text, '^\d{{4}}-\d\d-\d\d to ')
    )
    JOIN new_loads ON load_date = try_cast(text[:10] AS DATE) + shift
), best AS (
    SELECT *, (typed != known)::INT AS edits FROM pairs
    WHERE CASE WHEN levenshtein(typed, known) <= 4 THEN list_bool_or([
        left(typed, i) = left(known, i)
        AND (typed[i + 2:] IN (known[i + 1:], known[i + 2:]) OR typed[i + 1:] = known[i + 2:])
        FOR i IN range(length(typed) + 1)
    ]) END
    QUALIFY row_number() OVER (PARTITION BY trip ORDER BY edits, day_gap, sheet_row DESC) = 1
)
SELECT trip, receipt_count, suggested_key, edits, day_gap FROM orphans LEFT JOIN best USING (trip)
"""

# Parse each file into a list of records and each record into a list of cells.
EXPORT_FILES_CTE = rf"""export_files AS (
    SELECT export_id, tab, deliveries,
        [
            [
                if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
                FOR cell IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR record IN regexp_extract_all(regexp_replace(content, '^\x{{FEFF}}', ''), '(?:[^"\r\n]|"[^"]*")+')
        ] AS records,
        coalesce(records[1], []) AS header,
        CASE tab {" ".join(f"WHEN '{spec.tab}' THEN {list(spec.headers.values())}" for spec in TABLES)}
            ELSE [] END AS expected,
        len(expected) > 0 AND list_has_all(header, expected) AS accepted
    FROM (SELECT export_id, tab, content, count(*) AS deliveries FROM tab_exports GROUP BY ALL)
), export_records AS (
    SELECT export_id, tab, header, accepted, unnest(range(1, len(records))) AS record_no, unnest(records[2:]) AS cells
    FROM export_files
)"""

INGEST_TABS = f"""WITH {EXPORT_FILES_CTE}
SELECT export_id, tab, record_no, column_no::INT AS column_no, header[column_no] AS column_name,
    nullif(cells[column_no], '') AS value
FROM (SELECT *, unnest(range(1, len(header) + 1)) AS column_no FROM export_records)
"""

EXPORT_HEADER_CHECK = f"""WITH {EXPORT_FILES_CTE}
SELECT export_id, tab, deliveries, greatest(len(records) - 1, 0) AS record_count,
    [name FOR name IN expected IF NOT list_contains(header, name)] AS missing_headers,
    [name FOR name IN header IF NOT list_contains(expected, name)] AS extra_headers,
    accepted
FROM export_files
"""
