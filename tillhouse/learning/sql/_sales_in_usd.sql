SELECT customer_id, placed_at::DATE AS day, total::DOUBLE / rate AS usd
FROM $_valued_orders JOIN $_rates USING (currency)
WHERE status = 'delivered' AND customer_id IS NOT NULL AND placed_at IS NOT NULL
