SELECT customer_id, (DATE '2025-01-01' - max(day))::INTEGER AS recency_days,
       count(*) AS frequency, fsum(usd) AS revenue_usd
FROM $_sales_in_usd
WHERE day < '2025-01-01'
GROUP BY customer_id
