SELECT product.*,
       count(*) FILTER (status = 'delivered') AS delivered_lines,
       count(*) FILTER (status = 'cancelled') AS cancelled_lines,
       coalesce(sum(quantity) FILTER (status = 'delivered'), 0)::BIGINT AS items_sold,
       coalesce(fsum(line_total::DOUBLE / rate) FILTER (status = 'delivered'), 0) AS revenue_usd,
       cancelled_lines / nullif(delivered_lines + cancelled_lines, 0) AS cancellation_rate,
       min(placed_at) FILTER (status = 'delivered') AS first_sold_at,
       max(placed_at) FILTER (status = 'delivered') AS last_sold_at
FROM $stg_products product
LEFT JOIN $_lines USING (product_id)
LEFT JOIN $_orders USING (order_id)
LEFT JOIN $_rates USING (currency)
GROUP BY 1, 2, 3, 4, 5
