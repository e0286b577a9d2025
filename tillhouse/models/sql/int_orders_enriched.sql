SELECT header.* REPLACE (lower(header.status) AS status),
       first_name, last_name, city, registered_at AS customer_registered_at,
       totals.* EXCLUDE (order_id),
       (delivered_at::DATE - placed_at::DATE)::INTEGER AS days_to_deliver,
       (placed_at::DATE - registered_at::DATE)::INTEGER AS days_since_registration
FROM raw_orders header
LEFT JOIN $order_totals totals USING (order_id)
LEFT JOIN raw_customers USING (customer_id)
