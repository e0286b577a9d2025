SELECT customer_id, count(*) AS total_orders,
       count(*) FILTER (status = 'delivered') AS delivered_orders,
       count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       min(placed_at) AS first_order_at, max(placed_at) AS last_order_at,
       total_orders > 1 AS is_repeat_buyer,
       if(is_repeat_buyer, last_order_at::DATE - first_order_at::DATE, NULL)::INTEGER
           AS days_between_first_and_last_order
FROM $_orders
WHERE customer_id IS NOT NULL
GROUP BY customer_id
