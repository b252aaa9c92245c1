"""DuckDB SQL reference implementations of the exact analyses, used by the tests to validate the Spark results."""

from haulbook.reports.duckdb_sql import (
    EXACT_COSTS,
    FIGURES,
    PAIRED_COSTS,
    PROFIT_ORDER,
    build_half_even_division_sql,
)

MONTHLY_PROFIT_STATEMENT = """WITH entries AS (
    SELECT load_date AS day, 1 AS loads, total_miles, revenue, 0 AS fuel, 0 AS other FROM loads
    UNION ALL SELECT stop_date, 0, 0, 0, total_cost, 0 FROM fuel_stops
    UNION ALL SELECT expense_date, 0, 0, 0, 0, amount FROM expenses
), months AS (
    SELECT date_trunc('month', day) AS start, sum(loads)::BIGINT AS load_count, sum(total_miles)::BIGINT AS total_miles,
        sum(revenue)::DECIMAL(20,2) AS revenue, sum(fuel)::DECIMAL(20,2) AS fuel_cost,
        sum(other)::DECIMAL(20,2) AS other_expenses, sum(revenue - fuel - other)::DECIMAL(20,2) AS net_profit
    FROM entries GROUP BY 1
)
SELECT strftime(start, '%Y-%m') AS month, * EXCLUDE (start),
    (SELECT sum(net_profit) FROM months WHERE year(start) = year(this.start) AND start <= this.start)::DECIMAL(20,2)
        AS ytd_profit,
    (SELECT net_profit FROM months WHERE start + INTERVAL 1 YEAR = this.start) AS prior_year_profit
FROM months AS this
"""

COST_OVERCOUNT_AUDIT = f"""
SELECT strftime(load_date, '%Y-%m') AS month, count(*) AS load_count,
    count(*) FILTER (cost != legacy) AS loads_affected,
    sum(cost)::DECIMAL(20,2) AS true_cost, sum(legacy)::DECIMAL(38,2) AS legacy_cost,
    count(*) FILTER (revenue >= cost AND revenue < legacy) AS false_losses
FROM loads
JOIN (SELECT load_id, fuel + other AS cost FROM ({EXACT_COSTS})) USING (load_id)
JOIN (SELECT load_id, fuel + other AS legacy FROM ({PAIRED_COSTS})) USING (load_id)
GROUP BY 1
"""

LANE_CONSISTENCY = f"""WITH {FIGURES}, trips AS (
    SELECT *, dense_rank() OVER (ORDER BY pickup_location, dropoff_location) AS lane,
        net_profit::DOUBLE / total_miles AS per_mile
    FROM figures
), months AS (
    SELECT lane, year(load_date) * 12 + month(load_date) AS month_no, sum(net_profit) > 0 AS paid
    FROM trips GROUP BY 1, 2
), streaks AS (
    SELECT lane, count(*) AS length FROM (
        SELECT lane, month_no - row_number() OVER (PARTITION BY lane ORDER BY month_no) AS streak FROM months WHERE paid
    ) GROUP BY lane, streak
)
SELECT pickup_location, dropoff_location, count(*) AS number_of_trips, count(*) FILTER (net_profit < 0) AS loss_trips,
    median(per_mile) AS median_profit_per_mile, stddev_samp(per_mile) AS stddev_profit_per_mile,
    (SELECT count(*) FROM months WHERE lane = trips.lane)::INT AS months_run,
    (SELECT count(*) FROM months WHERE lane = trips.lane AND paid)::INT AS months_profitable,
    (SELECT coalesce(max(length), 0) FROM streaks WHERE lane = trips.lane)::INT AS longest_streak
FROM trips GROUP BY lane, pickup_location, dropoff_location HAVING count(*) >= 5
"""

TOLL_HEAVY_LANES = """
SELECT pickup_location, dropoff_location, count(*) AS number_of_trips, count(tolls) AS tolled_trips,
    sum(tolls)::DECIMAL(20,2) AS toll_total, sum(tolls)::DOUBLE / sum(total_miles) AS toll_per_mile,
    if(sum(revenue) > 0, sum(tolls)::DOUBLE / sum(revenue)::DOUBLE, NULL) AS toll_share
FROM loads
LEFT JOIN (SELECT load_id, sum(amount) AS tolls FROM expenses WHERE category = 'Toll' GROUP BY 1) USING (load_id)
GROUP BY 1, 2 HAVING count(tolls) > 0
"""

LANE_RATE_TREND = """
SELECT this.load_id, this.revenue::DOUBLE / this.total_miles AS revenue_per_mile, count(earlier.load_id) AS prior_trips,
    sum(earlier.revenue)::DOUBLE / sum(earlier.total_miles) AS prior_revenue_per_mile,
    if(prior_revenue_per_mile > 0, revenue_per_mile / prior_revenue_per_mile, NULL) AS rate_ratio
FROM loads AS this LEFT JOIN loads AS earlier
    ON earlier.pickup_location IS NOT DISTINCT FROM this.pickup_location
    AND earlier.dropoff_location IS NOT DISTINCT FROM this.dropoff_location
    AND earlier.load_date BETWEEN this.load_date - 90 AND this.load_date - 1
GROUP BY this.load_id, this.revenue, this.total_miles
"""

BACKHAUL_MATCHES = """
SELECT this.load_id, count(later.load_id) OVER (PARTITION BY this.load_id) AS option_count,
    later.load_id AS next_load_id, (later.load_date - this.load_date)::INT AS gap_days, later.revenue AS next_revenue,
    if(later.load_id IS NULL, NULL, coalesce(later.dropoff_location = this.pickup_location, false)) AS returns_to_origin
FROM loads AS this LEFT JOIN loads AS later
    ON later.pickup_location = this.dropoff_location
    AND later.load_date BETWEEN this.load_date + 1 AND this.load_date + 7
QUALIFY row_number() OVER (PARTITION BY this.load_id ORDER BY later.load_date, later.revenue DESC, later.load_id) = 1
"""

PROFIT_DECILE_EXPENSE_MIX = f"""WITH {FIGURES}, deciles AS (
    SELECT *, count(*) OVER (PARTITION BY decile) AS decile_loads FROM (
        SELECT load_id, (1 + 10 * (row_number() OVER (ORDER BY {PROFIT_ORDER}) - 1) // count(*) OVER ())::INT AS decile
        FROM figures
    )
)
SELECT decile, category, decile_loads, count(DISTINCT load_id) AS loads_with_category,
    sum(amount)::DECIMAL(20,2) AS total_spent,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY decile), 0)::DOUBLE AS share
FROM expenses JOIN deciles USING (load_id) GROUP BY 1, 2, 3
"""

UNPLANNED_COST_LOSSES = f"""WITH {FIGURES}
SELECT load_id, net_profit,
    (sum(if(category IN ('Maintenance', 'Fine'), amount, 0)) OVER (PARTITION BY load_id))::DECIMAL(20,2)
        AS unplanned_cost,
    net_profit + unplanned_cost >= 0 AS sunk_by_unplanned,
    expense_id AS top_expense_id, category AS top_category, amount AS top_amount
FROM figures LEFT JOIN expenses USING (load_id) WHERE net_profit < 0
QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY amount DESC, expense_id) = 1
"""

PROFIT_AFTER_OVERHEAD = f"""WITH {FIGURES}, hauls AS (
    SELECT *, strftime(load_date, '%Y-%m') AS month, sum(total_miles) OVER (PARTITION BY month) AS month_miles,
        (sum(total_miles) OVER (PARTITION BY month ORDER BY load_id))::BIGINT AS so_far
    FROM figures WHERE revenue != 0 OR total_miles != 1
), overhead AS (
    SELECT month, sum(paid) AS paid FROM (
        SELECT paid, (SELECT month FROM hauls ORDER BY abs(date_diff('month', day, load_date)), month LIMIT 1) AS month
        FROM (
            SELECT load_id, stop_date AS day, total_cost AS paid FROM fuel_stops
            UNION ALL SELECT load_id, expense_date, amount FROM expenses
        ) SEMI JOIN (FROM loads WHERE revenue = 0 AND total_miles = 1) USING (load_id)
    ) GROUP BY 1
)
SELECT load_id, month, net_profit,
    ({build_half_even_division_sql("coalesce(paid, 0) * so_far", "month_miles", 2)}
        - {build_half_even_division_sql("coalesce(paid, 0) * (so_far - total_miles)", "month_miles", 2)})::DECIMAL(20,2) AS overhead_share,
    (net_profit - overhead_share)::DECIMAL(20,2) AS profit_after_overhead
FROM hauls LEFT JOIN overhead USING (month)
"""

WAIT_TIME_PROFIT = f"""WITH {FIGURES}
SELECT coalesce(is_drop_and_hook, false) AS is_drop_and_hook,
    CASE WHEN wait_time_hours >= 4 THEN '4h_plus' WHEN wait_time_hours >= 2 THEN '2h_to_4h' ELSE 'under_2h' END
        AS wait_band,
    count(*) AS load_count, coalesce(sum(wait_time_hours), 0)::DECIMAL(20,2) AS wait_hours,
    sum(total_other_expenses)::DOUBLE / count(*) AS avg_other_expenses,
    avg(net_profit::DOUBLE / total_miles) AS avg_profit_per_mile,
    median(net_profit::DOUBLE / total_miles) AS median_profit_per_mile
FROM figures GROUP BY 1, 2
"""

FUEL_OVERPAYMENT = """
SELECT *, price_per_gallon / station_median AS station_ratio, price_per_gallon / fleet_median AS fleet_ratio FROM (
    SELECT fuel_id, strftime(stop_date, '%Y-%m') AS month, total_cost::DOUBLE / gallons::DOUBLE AS price_per_gallon,
        if(location IS NULL, NULL, median(price_per_gallon) OVER (PARTITION BY month, location)) AS station_median,
        median(price_per_gallon) OVER (PARTITION BY month) AS fleet_median
    FROM fuel_stops
)
"""

LANE_NETWORK_GROUPS = """WITH RECURSIVE links AS (
    SELECT pickup_location AS place, dropoff_location AS neighbour FROM loads
    UNION SELECT dropoff_location, pickup_location FROM loads
), reach AS (
    SELECT place, place AS member FROM links WHERE place IS NOT NULL
    UNION SELECT reach.place, neighbour FROM reach JOIN links ON links.place = member WHERE neighbour IS NOT NULL
), places AS (
    SELECT place, min(member) AS network, count(DISTINCT member) AS place_count FROM reach GROUP BY 1
), sizes AS (
    SELECT network, count(*) AS load_count
    FROM loads JOIN places ON place = coalesce(dropoff_location, pickup_location) GROUP BY 1
)
SELECT place, network, place_count, load_count FROM places JOIN sizes USING (network)
"""

_MULTI_LEG_TOUR_CTES = ", ".join(f"""tours_{legs} AS (
    SELECT pickup_location AS start_place, {legs} AS legs, (worth + best_profit)::DECIMAL(20,2) AS best_profit,
        dropoff_location AS next_place
    FROM lanes JOIN tours_{legs - 1} AS rest ON rest.start_place = dropoff_location
    QUALIFY row_number() OVER (
        PARTITION BY pickup_location ORDER BY worth + rest.best_profit DESC, dropoff_location
    ) = 1
)""" for legs in range(1, 6))

BEST_LANE_TOURS = f"""WITH {FIGURES}, lanes AS (
    SELECT pickup_location, dropoff_location, {build_half_even_division_sql("sum(net_profit)", "count(*)", 2)} AS worth FROM figures
    WHERE pickup_location IS NOT NULL AND dropoff_location IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
), tours_0 AS (SELECT DISTINCT dropoff_location AS start_place, 0 AS best_profit FROM lanes), {_MULTI_LEG_TOUR_CTES}
{" UNION ALL ".join(f"SELECT * FROM tours_{legs}" for legs in range(1, 6))}
"""
