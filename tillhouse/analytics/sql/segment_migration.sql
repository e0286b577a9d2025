WITH segments AS (
    SELECT account.customer_id, cut_off,
           CASE WHEN count(order_id) = 0 THEN 'no_orders'
                WHEN count(order_id) = 1 THEN 'one_time'
                WHEN sum(total) FILTER (status = 'delivered') >= 500 THEN 'high_value'
                ELSE 'repeat' END AS segment
    FROM (
        SELECT customer_id, unnest([DATE '2024-01-01', DATE '2025-01-01']) AS cut_off
        FROM $_customers
    ) account
    LEFT JOIN $_valued_orders sale ON sale.customer_id = account.customer_id AND placed_at < cut_off
    GROUP BY 1, 2
)
SELECT earlier.segment AS from_segment, later.segment AS to_segment, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS share
FROM segments earlier JOIN segments later USING (customer_id)
WHERE earlier.cut_off < later.cut_off
GROUP BY 1, 2
