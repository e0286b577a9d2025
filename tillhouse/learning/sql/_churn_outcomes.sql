SELECT customer_id, (-max(day) FILTER (day < 0))::INTEGER AS recency_days,
       NOT bool_or(day BETWEEN 0 AND 89) AS churned
FROM (SELECT customer_id, placed_at::DATE - DATE '2024-07-01' AS day FROM raw_orders)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING min(day) < 0
