WITH visits AS (
    SELECT DISTINCT placed_at::DATE AS visited, customer_id, unnest([country, 'ALL']) AS country
    FROM raw_orders
)
SELECT day, grid.country,
       count(DISTINCT customer_id) FILTER (visited = day) AS active_1d,
       count(DISTINCT customer_id) FILTER (visited > day - 30) AS active_30d,
       count(DISTINCT customer_id) AS active_365d
FROM (SELECT day, unnest(['AU', 'US', 'UK', 'ALL']) AS country FROM $_days) grid
LEFT JOIN visits ON visits.country = grid.country AND visited BETWEEN day - 364 AND day
GROUP BY 1, 2
