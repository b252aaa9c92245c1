"""Reference DuckDB SQL for each job's output. The tests compare the Spark results against these queries."""

from haulbook.ingest.duckdb_sql import (
    DIFF_SELECT,
    EXPORT_FILES_CTE,
    LATEST_VERSION_CTES,
    LOAD_VALUES,
    RELOAD_CTES,
)
from haulbook.reports.duckdb_sql import (
    COMPARED,
    FANOUT_FIGURES,
    FIGURES,
    LANE_MEANS,
    MONTHLY_EXPENSES,
    PROFITABILITY_COLUMNS,
    build_half_even_division_sql,
)
from haulbook.schema import EXPENSES, FUEL_STOPS, TABLES, TableSpec

LEDGER = """
SELECT 'loads' AS table_name, load_id AS row_id, load_id, load_date AS entry_date, dropoff_location AS label,
    revenue AS money
FROM new_loads
UNION ALL SELECT 'fuel_stops', fuel_id, load_id, stop_date, location, total_cost FROM new_fuel_stops
UNION ALL SELECT 'expenses', expense_id, load_id, expense_date, category, amount FROM new_expenses
"""

WAREHOUSE_RELOAD = f"WITH {RELOAD_CTES} {LEDGER}"


def _build_sheet_cte(spec: TableSpec) -> str:
    select_list = ", ".join(
        f"cells[list_position(header, '{header}')] AS {name}"
        for name, header in spec.headers.items()
    )
    return f"""{spec.sheet} AS (
    SELECT row_number() OVER (ORDER BY export_id, record_no) AS sheet_row, {select_list}
    FROM export_records WHERE accepted AND tab = '{spec.tab}'
)"""


CSV_WORKBOOK_RELOAD = f"WITH {EXPORT_FILES_CTE}, {', '.join(map(_build_sheet_cte, TABLES))}, {RELOAD_CTES} {LEDGER}"

DATABASE_ROUND_TRIP = """
SELECT 'loads' AS table_name, load_id AS row_id, load_id, load_date AS entry_date, dropoff_location AS label,
    revenue AS money, pickup_location, total_miles, is_drop_and_hook, wait_time_hours,
    NULL::DECIMAL(6,3) AS gallons, NULL::VARCHAR AS description, notes
FROM loads
UNION ALL
SELECT 'fuel_stops', fuel_id, load_id, stop_date, location, total_cost, NULL, NULL, NULL, NULL, gallons, NULL, notes
FROM fuel_stops
UNION ALL
SELECT 'expenses', expense_id, load_id, expense_date, category, amount, NULL, NULL, NULL, NULL, NULL, description, notes
FROM expenses
"""

SHEETS_TO_PROFIT_REPORT = f"""WITH {RELOAD_CTES},
loads AS (FROM new_loads), fuel_stops AS (FROM new_fuel_stops), expenses AS (FROM new_expenses), {FIGURES}
SELECT {PROFITABILITY_COLUMNS} FROM figures
"""

LOAD_UPSERT = f"""WITH {LATEST_VERSION_CTES}, changes AS (
    SELECT load_id, change, typed.* FROM ({DIFF_SELECT}) JOIN typed USING (trip_key)
)
SELECT load_id, {LOAD_VALUES}, 'kept' AS action FROM loads ANTI JOIN changes USING (load_id)
UNION ALL SELECT load_id, {LOAD_VALUES}, 'updated' FROM changes WHERE change = 'changed'
UNION ALL
SELECT (SELECT coalesce(max(load_id), 0) FROM loads) + row_number() OVER (ORDER BY sheet_row), {LOAD_VALUES}, 'inserted'
FROM changes WHERE change = 'added'
"""


def _build_append_sql(spec: TableSpec) -> str:
    dedup_cols = ", ".join(spec.alike_columns)
    max_id_sql = f"(SELECT coalesce(max({spec.id_column}), 0) FROM {spec.name})"
    return f"""WITH {LATEST_VERSION_CTES}, offered AS (
    SELECT sheet_row, {dedup_cols}, receipts.notes, struct_pack({dedup_cols}) AS purchase,
        row_number() OVER (PARTITION BY {dedup_cols} ORDER BY sheet_row) AS copy_no
    FROM checked_{spec.name} AS receipts JOIN stored ON trip = trip_key WHERE is_valid
), held AS (
    SELECT struct_pack({dedup_cols}) AS purchase, count(*) AS copies FROM {spec.name} GROUP BY 1
)
SELECT {max_id_sql} + row_number() OVER (ORDER BY sheet_row) AS {spec.id_column}, {dedup_cols}, notes
FROM offered LEFT JOIN held ON offered.purchase IS NOT DISTINCT FROM held.purchase
WHERE copy_no > coalesce(copies, 0)
"""


EXPENSE_APPEND_NEW = _build_append_sql(EXPENSES)

FUEL_APPEND_NEW = _build_append_sql(FUEL_STOPS)

WORKBOOK_MERGE = f"""WITH merged_loads AS (SELECT * EXCLUDE (action) FROM ({LOAD_UPSERT})),
added_fuel AS (WITH loads AS (FROM merged_loads) FROM ({FUEL_APPEND_NEW})),
added_expenses AS (WITH loads AS (FROM merged_loads) FROM ({EXPENSE_APPEND_NEW})),
new_loads AS (FROM merged_loads),
new_fuel_stops AS (FROM fuel_stops UNION ALL BY NAME FROM added_fuel),
new_expenses AS (FROM expenses UNION ALL BY NAME FROM added_expenses)
{LEDGER}"""

MONTHLY_EXPENSES_REFRESH = f"""WITH {RELOAD_CTES}, earlier AS ({MONTHLY_EXPENSES}),
fresh AS (WITH expenses AS (FROM new_expenses) {MONTHLY_EXPENSES})
SELECT *, 'sheet' AS source FROM fresh
UNION ALL SELECT *, 'stored' FROM earlier WHERE month NOT IN (SELECT month FROM fresh)
"""

REPORT_RUN = f"""WITH {FIGURES}
SELECT report, row_count, coalesce(total, 0)::DECIMAL(20,2) AS total FROM (
    SELECT 'load_profitability' AS report, count(*) AS row_count, sum(net_profit) AS total FROM figures
    UNION ALL SELECT 'monthly_expenses', count(*), sum(total_spent) FROM ({MONTHLY_EXPENSES})
    UNION ALL SELECT 'route_performance', count(*), sum(number_of_trips)::BIGINT FROM ({LANE_MEANS})
    UNION ALL SELECT 'expense_details', count(*), sum(amount) FROM expenses JOIN loads USING (load_id)
)
"""


def _build_trip_summary_sql(metrics_ctes: str, money_type: str) -> str:
    return f"""WITH {metrics_ctes}, {COMPARED}
SELECT load_id, dropoff_location, total_miles, revenue, total_cost, net_profit,
    {build_half_even_division_sql("net_profit", "total_miles", 2)}::{money_type} AS profit_per_mile,
    {build_half_even_division_sql("total_cost", "total_miles", 2)}::{money_type} AS expenses_per_mile
FROM compared
"""


TRIP_COMPARISON_EXPORT = _build_trip_summary_sql(FIGURES, "DECIMAL(20,2)")

TRIP_COMPARISON_FANOUT = _build_trip_summary_sql(FANOUT_FIGURES, "DECIMAL(38,2)")

KEY_TRIP_PIVOT = f"""WITH {FIGURES}, {COMPARED}, sums AS (
    SELECT trip_label, category, sum(amount) AS amount FROM expenses JOIN compared USING (load_id) GROUP BY 1, 2
), categories AS (
    SELECT category, (row_number() OVER (ORDER BY sum(amount) DESC, category))::INT AS column_no FROM sums GROUP BY 1
), cells AS (
    SELECT unnest((SELECT list(DISTINCT trip_label) FROM sums)) AS trip_label, * FROM categories
)
SELECT trip_label, category, column_no, coalesce(amount, 0)::DECIMAL(20,2) AS amount
FROM cells LEFT JOIN sums USING (trip_label, category)
"""

DASHBOARD_CUBE = f"""WITH {FIGURES}
SELECT grouping(month, dropoff_location, is_drop_and_hook)::INT AS rolled_up, month, dropoff_location, is_drop_and_hook,
    count(*) AS load_count, count(*) FILTER (net_profit < 0) AS loss_count, sum(total_miles)::BIGINT AS total_miles,
    sum(revenue)::DECIMAL(20,2) AS revenue, sum(net_profit)::DECIMAL(20,2) AS net_profit,
    sum(net_profit)::DOUBLE / sum(total_miles) AS profit_per_mile
FROM (SELECT *, strftime(load_date, '%Y-%m') AS month FROM figures)
GROUP BY CUBE (month, dropoff_location, is_drop_and_hook) HAVING count(*) > 0
"""

_PUBLISHED_TOTALS = f"""
SELECT report AS output, row_count, coalesce(total, 0)::DECIMAL(20,2) AS total FROM (
    FROM ({REPORT_RUN})
    UNION ALL SELECT 'trip_comparison_summary', count(*), sum(net_profit) FROM ({TRIP_COMPARISON_EXPORT})
    UNION ALL SELECT 'dashboard_cube', count(*), sum(net_profit) FROM ({DASHBOARD_CUBE})
)"""

REPORT_PUBLISH = f"""WITH {RELOAD_CTES}
SELECT 1 AS run, * FROM ({_PUBLISHED_TOTALS})
UNION ALL SELECT 2, * FROM (
    WITH loads AS (FROM new_loads), fuel_stops AS (FROM new_fuel_stops), expenses AS (FROM new_expenses)
    {_PUBLISHED_TOTALS}
)
"""
