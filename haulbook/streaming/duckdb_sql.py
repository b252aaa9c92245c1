"""DuckDB reference queries for the final state of the streaming tables. Tests compare the Spark results against them."""

from haulbook.ingest.duckdb_sql import LATEST_VERSION_CTES, RELOAD_CTES
from haulbook.reports.duckdb_sql import FIGURES

STREAM_EXPENSE_INTAKE = f"""WITH {RELOAD_CTES}
SELECT sheet_row,
    CASE WHEN trip_key IS NULL THEN 'orphan' WHEN is_valid THEN 'accepted' ELSE 'invalid' END AS status,
    trip_keys.load_id, new_expenses.expense_date, new_expenses.category, new_expenses.amount
FROM checked_expenses LEFT JOIN trip_keys ON trip = trip_key LEFT JOIN new_expenses USING (sheet_row)
"""

STREAM_TRIP_LINKING = f"""WITH {LATEST_VERSION_CTES}
SELECT fuel.sheet_row, trip, total_cost, typed.sheet_row AS load_row
FROM checked_fuel_stops AS fuel LEFT JOIN typed ON trip = trip_key WHERE is_valid
"""

STREAM_MONTHLY_EXPENSES = """
SELECT strftime(expense_date, '%Y-%m') AS month, category, count(*) AS receipt_count,
    sum(amount)::DECIMAL(20,2) AS total_spent
FROM expenses GROUP BY 1, 2
"""

STREAM_LOAD_PROFIT = f"""WITH {FIGURES}
SELECT load_id,
    (SELECT count(*) FROM fuel_stops WHERE load_id = figures.load_id)
    + (SELECT count(*) FROM expenses WHERE load_id = figures.load_id) AS receipt_count,
    total_fuel_cost, total_other_expenses, net_profit, net_profit < 0 AS is_loss
FROM figures
"""

STREAM_FUEL_PRICE_WINDOWS = """
SELECT date_trunc('week', stop_date)::DATE - days_back AS window_start, location, count(*) AS stop_count,
    sum(gallons)::DECIMAL(20,3) AS gallons, sum(total_cost)::DECIMAL(20,2) AS total_cost,
    sum(total_cost)::DOUBLE / sum(gallons)::DOUBLE AS price_per_gallon
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM fuel_stops) GROUP BY 1, 2
"""
