WITH paused AS (
    SELECT *, (placed_at > lag(placed_at) OVER history + INTERVAL 30 MINUTES) IS TRUE AS starts
    FROM $_orders
    WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL
    WINDOW history AS (PARTITION BY customer_id ORDER BY placed_at)
)
SELECT customer_id, min(placed_at) AS started_at, max(placed_at) AS ended_at, count(*) AS orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders
FROM (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY customer_id ORDER BY placed_at) AS burst
    FROM paused
)
GROUP BY customer_id, burst
HAVING count(*) > 1
