WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', placed_at)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS first_month
    FROM raw_orders
    WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL
),
expected AS (
    SELECT customer_id, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
)
SELECT month, count(first_month) AS active_customers,
       count(*) FILTER (first_month = month) AS new_customers,
       count(first_month) FILTER (was_active) AS retained_customers,
       active_customers - new_customers - retained_customers AS returning_customers,
       count(*) - active_customers AS lapsed_customers
FROM active FULL JOIN expected USING (customer_id, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY month
