"""DuckDB reference queries for the reports, used by the tests to verify the Spark results."""


def _figures(costs_sql: str, money_type: str) -> str:
    return f"""figures AS (
    SELECT loads.*,
        fuel::{money_type} AS total_fuel_cost,
        other::{money_type} AS total_other_expenses,
        (fuel + other)::{money_type} AS total_cost,
        (revenue - fuel - other)::{money_type} AS net_profit,
        (fuel + other)::DOUBLE / total_miles AS cost_per_mile,
        total_miles / nullif(gallons, 0)::DOUBLE AS miles_per_gallon
    FROM loads JOIN ({costs_sql}) USING (load_id)
)"""


EXACT_COSTS = """
    SELECT load_id, coalesce(fuel, 0) AS fuel, coalesce(other, 0) AS other, gallons
    FROM loads
    LEFT JOIN (SELECT load_id, sum(total_cost) AS fuel, sum(gallons) AS gallons FROM fuel_stops GROUP BY 1)
        USING (load_id)
    LEFT JOIN (SELECT load_id, sum(amount) AS other FROM expenses GROUP BY 1) USING (load_id)
"""

# Runs the actual fan-out join, to verify the row-count multiplication that the Spark code uses instead.
PAIRED_COSTS = """
    SELECT load_id, coalesce(sum(total_cost), 0) AS fuel, coalesce(sum(amount), 0) AS other, sum(gallons) AS gallons
    FROM loads LEFT JOIN fuel_stops USING (load_id) LEFT JOIN expenses USING (load_id)
    GROUP BY load_id
"""

FIGURES = _figures(EXACT_COSTS, "DECIMAL(20,2)")
FANOUT_FIGURES = _figures(PAIRED_COSTS, "DECIMAL(38,2)")
PROFIT_ORDER = "net_profit, load_date DESC, load_id"


def build_half_even_division_sql(dividend: str, divisor: str, places: int) -> str:
    """Build SQL that divides amounts with up to two decimals, rounding half to even in integer arithmetic."""
    numerator = f"abs(({dividend}) * 100)::HUGEINT * {10**places}"
    denominator = f"nullif(({divisor}) * 100, 0)::HUGEINT"
    quotient = f"(({numerator}) // {denominator})"
    twice_remainder = f"2 * (({numerator}) % {denominator})"
    rounds_up = f"({twice_remainder} > {denominator} OR ({twice_remainder} = {denominator} AND {quotient} % 2 = 1))"
    return f"((sign({dividend}) * ({quotient} + {rounds_up}::INT))::DECIMAL(30,0) * {10**-places:.{places}f})"


def _build_key_trips_cte(group: str) -> str:
    return f"""placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY {group} ORDER BY {PROFIT_ORDER}) AS place,
        count(*) OVER (PARTITION BY {group}) AS number_of_trips
    FROM figures
), remaining AS (
    SELECT *, abs(net_profit * (number_of_trips - 2) - sum(net_profit) OVER (PARTITION BY {group})) AS distance
    FROM placed WHERE place NOT IN (1, number_of_trips)
), key_trips AS (
    SELECT 1 AS role_no, 'LOW' AS role, * FROM placed WHERE place = 1
    UNION ALL SELECT 2, 'AVG', * FROM placed WHERE place = 1 AND number_of_trips <= 2
    UNION ALL (
        SELECT 2, 'AVG', * EXCLUDE (distance) FROM remaining
        QUALIFY row_number() OVER (PARTITION BY {group} ORDER BY distance, place) = 1
    )
    UNION ALL SELECT 3, 'HIGH', * FROM placed WHERE place = number_of_trips
)"""


COMPARED = f"""{_build_key_trips_cte("true")}, compared AS (
    SELECT *, concat_ws(chr(10), role, dropoff_location) AS trip_label FROM key_trips
    QUALIFY role_no = max(role_no) OVER (PARTITION BY load_id)
)"""

PROFITABILITY_COLUMNS = """load_id, load_date, pickup_location, dropoff_location, revenue, total_miles,
    total_fuel_cost, total_other_expenses, total_cost, net_profit, cost_per_mile, miles_per_gallon"""

DETAIL_COLUMNS = """expense_id, load_id, load_date, dropoff_location, expense_date, category, amount,
    description AS item_description, expenses.notes AS reason_for_expense"""

LANE_MEANS = """
SELECT pickup_location, dropoff_location, count(*) AS number_of_trips,
    avg(net_profit::DOUBLE / total_miles) AS avg_profit_per_mile,
    avg(revenue::DOUBLE / total_miles) AS avg_revenue_per_mile,
    avg(cost_per_mile) AS avg_cost_per_mile,
    avg(miles_per_gallon) AS avg_mpg
FROM figures GROUP BY 1, 2
"""

LOAD_PROFITABILITY = f"WITH {FIGURES} SELECT {PROFITABILITY_COLUMNS} FROM figures"

LOAD_PROFITABILITY_FANOUT = (
    f"WITH {FANOUT_FIGURES} SELECT {PROFITABILITY_COLUMNS} FROM figures"
)

MONTHLY_EXPENSES = """
SELECT strftime(expense_date, '%Y-%m') AS month, category, sum(amount)::DECIMAL(20,2) AS total_spent
FROM expenses GROUP BY 1, 2
"""

ROUTE_PERFORMANCE = f"WITH {FIGURES} {LANE_MEANS}"

ROUTE_PERFORMANCE_FANOUT = f"WITH {FANOUT_FIGURES} {LANE_MEANS}"

EXPENSE_DETAILS = f"SELECT {DETAIL_COLUMNS} FROM expenses JOIN loads USING (load_id)"

TRIP_PROFIT_SERIES = f"""WITH {FIGURES}
SELECT dropoff_location || strftime(load_date, ' (%m-%d)') AS trip_label, count(*) AS trip_count,
    sum(net_profit)::DOUBLE / count(*) AS net_profit
FROM figures WHERE dropoff_location IS NOT NULL GROUP BY 1
"""

EXPENSE_SHARE = f"""
SELECT category, total_spent, {build_half_even_division_sql("100 * total_spent", "all_spent", 1)}::DECIMAL(4,1) AS share_pct
FROM (
    SELECT category, sum(amount)::DECIMAL(20,2) AS total_spent, sum(sum(amount)) OVER () AS all_spent
    FROM expenses GROUP BY 1
)
"""

DESTINATION_PROFIT = f"""WITH {FIGURES}
SELECT dropoff_location, count(*) AS lane_count, avg(avg_profit_per_mile) AS avg_profit_per_mile
FROM ({LANE_MEANS}) WHERE dropoff_location IS NOT NULL GROUP BY 1
"""

TRIP_DRILLDOWN = """
SELECT category, sum(amount)::DECIMAL(20,2) AS amount FROM expenses JOIN loads USING (load_id)
WHERE dropoff_location = 'Bravanwick, BQ' AND load_date = DATE '2025-07-26' GROUP BY 1
"""

BOTTOM_TRIPS = f"""WITH {FIGURES}
SELECT (row_number() OVER (ORDER BY {PROFIT_ORDER}))::INT AS position, load_id, net_profit
FROM figures QUALIFY position <= 5
"""

KEY_TRIPS = (
    f"WITH {FIGURES}, {COMPARED} SELECT role, {PROFITABILITY_COLUMNS} FROM key_trips"
)

LANE_KEY_TRIPS = f"""WITH {FIGURES}, {_build_key_trips_cte("pickup_location, dropoff_location")}
SELECT pickup_location, dropoff_location, role, load_id, net_profit, number_of_trips FROM key_trips
"""

KEY_TRIP_EXPENSES = f"""WITH {FIGURES}, {COMPARED}
SELECT trip_label, {DETAIL_COLUMNS} FROM expenses JOIN compared USING (load_id)
"""

KEY_TRIP_COVERAGE = f"""WITH {FIGURES}, {COMPARED}
SELECT load_id, trip_label, count(expense_id) AS expense_rows, count(expense_id) = 0 AS is_missing
FROM compared LEFT JOIN expenses USING (load_id) GROUP BY 1, 2
"""

EXTREMES = f"""
best AS (SELECT * FROM figures ORDER BY net_profit DESC, load_date DESC, load_id LIMIT 1),
worst AS (SELECT * FROM figures ORDER BY {PROFIT_ORDER} LIMIT 1)"""

PROFIT_EXTREMES = f"""WITH {FIGURES}, {EXTREMES}
SELECT 'most_profitable' AS kind, load_id, dropoff_location, load_date, net_profit FROM best
UNION ALL SELECT 'least_profitable', load_id, dropoff_location, load_date, net_profit FROM worst
"""

LOSS_DIAGNOSIS = f"""WITH {FIGURES}, {EXTREMES}
SELECT load_id, dropoff_location, revenue, total_fuel_cost, total_other_expenses, total_cost
FROM worst WHERE net_profit < 0
"""

CATEGORY_SPEND = """
SELECT category, coalesce(sum(amount), 0)::DECIMAL(20,2) AS total_spent
FROM (VALUES ('Food'), ('Maintenance')) named(category) LEFT JOIN expenses USING (category) GROUP BY 1
"""

_TRIP_TEXT = """' trip went to ' || coalesce(dropoff_location, 'an unnamed place') || ' on ' || load_date
    || '; its net profit was $' || net_profit || '.'"""

FINDINGS = f"""{EXTREMES}, spend AS ({CATEGORY_SPEND})
SELECT 1 AS position, 'best_trip' AS topic, load_id, net_profit AS amount, 'The best' || {_TRIP_TEXT} AS message
FROM best
UNION ALL SELECT 2, 'worst_trip', load_id, net_profit, 'The worst' || {_TRIP_TEXT} FROM worst
UNION ALL SELECT 3, 'loss', load_id, total_cost,
    'That trip lost money: it paid $' || revenue || ' and cost $' || total_cost || ', made up of $'
    || total_fuel_cost || ' for fuel and $' || total_other_expenses || ' of other expenses.'
FROM worst WHERE net_profit < 0
UNION ALL SELECT if(category = 'Food', 4, 5), lower(category), NULL, total_spent,
    category || ' has cost $' || total_spent || ' so far.'
FROM spend WHERE category = 'Food' OR total_spent > 0
"""

INSIGHT_REPORT = f"WITH {FIGURES}, {FINDINGS}"

INSIGHT_REPORT_FANOUT = f"WITH {FANOUT_FIGURES}, {FINDINGS}"

SQL_REPORT = f"""WITH {FIGURES},
spend AS (SELECT load_id, sum(amount) AS spent FROM expenses WHERE category = 'Maintenance' GROUP BY 1)
SELECT dropoff_location, count(*) AS load_count, sum(revenue)::DECIMAL(20,2) AS total_revenue,
    sum(total_fuel_cost)::DECIMAL(20,2) AS fuel_cost, coalesce(sum(spent), 0)::DECIMAL(20,2) AS category_spend
FROM figures LEFT JOIN spend USING (load_id) GROUP BY 1
"""
