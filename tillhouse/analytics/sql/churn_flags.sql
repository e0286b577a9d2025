SELECT customer_id, count(order_id) AS orders, max(placed_at) AS last_order_at,
       (DATE '2025-01-01' - last_order_at::DATE)::INTEGER AS days_since_last_order,
       (days_since_last_order > 90) IS TRUE AS is_churned
FROM $_customers LEFT JOIN (FROM $_orders WHERE placed_at < '2025-01-01') USING (customer_id)
GROUP BY customer_id
