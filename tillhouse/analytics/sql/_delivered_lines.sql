SELECT *, date_trunc('month', placed_at)::DATE AS month
FROM $_lines JOIN $_orders USING (order_id)
WHERE status = 'delivered'
