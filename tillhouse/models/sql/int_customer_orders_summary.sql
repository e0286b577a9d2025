SELECT customer_id, country, currency, city, customer_registered_at,
       count(*) AS total_orders,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       sum(if(status = 'delivered', order_total::DECIMAL(18, 2), 0))::DOUBLE AS total_revenue,
       avg(order_total::DECIMAL(18, 2)) FILTER (status = 'delivered') AS avg_order_value,
       min(placed_at) AS first_order_at,
       max(placed_at) AS last_order_at,
       total_orders > 1 AS is_repeat_buyer,
       if(is_repeat_buyer, last_order_at::DATE - first_order_at::DATE, NULL)::INTEGER
           AS days_between_first_and_last_order
FROM $int_orders_enriched
GROUP BY 1, 2, 3, 4, 5
