"""DuckDB reference queries for the data quality checks, used by the tests to verify the Spark results."""

DUPLICATE_RECEIPTS = """
SELECT 'fuel_stops' AS table_name, min(fuel_id) AS first_id, max(fuel_id) AS last_id, load_id, count(*) AS copies,
    (sum(total_cost) - total_cost)::DECIMAL(20,2) AS excess_money
FROM fuel_stops GROUP BY load_id, stop_date, gallons, total_cost, location HAVING count(*) > 1
UNION ALL
SELECT 'expenses', min(expense_id), max(expense_id), load_id, count(*), (sum(amount) - amount)::DECIMAL(20,2)
FROM expenses GROUP BY load_id, expense_date, category, amount, description HAVING count(*) > 1
"""

RECEIPT_DATE_AUDIT = """
SELECT table_name, row_id, load_id, (day - load_date)::INT AS day_offset, money,
    if(day < load_date, 'before_trip', 'after_trip') AS finding
FROM (
    SELECT 'fuel_stops' AS table_name, fuel_id AS row_id, load_id, stop_date AS day, total_cost AS money FROM fuel_stops
    UNION ALL SELECT 'expenses', expense_id, load_id, expense_date, amount FROM expenses
) JOIN loads USING (load_id)
WHERE day < load_date OR day > load_date + 14
"""
