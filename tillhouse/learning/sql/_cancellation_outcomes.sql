SELECT order_id, status = 'cancelled' AS is_cancelled
FROM $_orders
WHERE status IN ('delivered', 'cancelled') AND placed_at >= '2024-07-01'
