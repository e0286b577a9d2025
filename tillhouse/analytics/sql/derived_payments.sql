SELECT order_id, customer_id, total::DOUBLE AS amount, currency, placed_at AS paid_at,
       'completed' AS status
FROM $_valued_orders header
WHERE header.status IS DISTINCT FROM 'cancelled'
