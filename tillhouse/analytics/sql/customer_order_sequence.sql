SELECT order_id, customer_id, placed_at, currency,
       row_number() OVER history AS order_number,
       lag(order_id) OVER history AS previous_order_id,
       (placed_at::DATE - lag(placed_at::DATE) OVER history)::INTEGER AS days_since_previous,
       total::DOUBLE AS order_total,
       sum(if(status = 'delivered', total, 0)) OVER spending::DOUBLE AS running_revenue
FROM $_valued_orders
WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY placed_at, order_id),
       spending AS (PARTITION BY customer_id, currency ORDER BY placed_at, order_id)
