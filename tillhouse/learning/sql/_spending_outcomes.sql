SELECT customer_id, fsum(usd) FILTER (day < '2024-07-01') AS past_usd,
       coalesce(fsum(usd) FILTER (day - DATE '2024-07-01' BETWEEN 0 AND 89), 0) AS actual_usd
FROM $_sales_in_usd
GROUP BY customer_id
HAVING min(day) < '2024-07-01'
