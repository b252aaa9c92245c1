-- Revenue, fuel and the spend on one expense category (:category), per destination.
-- Receipts are summed per load before the join, so nothing counts twice and a busy load is one row.
WITH receipts AS (
    SELECT load_id, total_cost AS fuel, NULL AS spend FROM fuel_stops
    UNION ALL
    SELECT load_id, NULL, amount FROM expenses WHERE category = :category
),
per_load AS (
    SELECT load_id, sum(fuel) AS fuel, sum(spend) AS spend FROM receipts GROUP BY load_id
)
SELECT
    dropoff_location,
    count(*) AS load_count,
    CAST(sum(revenue) AS DECIMAL(20, 2)) AS total_revenue,
    CAST(coalesce(sum(fuel), 0) AS DECIMAL(20, 2)) AS fuel_cost,
    CAST(coalesce(sum(spend), 0) AS DECIMAL(20, 2)) AS category_spend
FROM loads LEFT JOIN per_load USING (load_id)
GROUP BY dropoff_location
