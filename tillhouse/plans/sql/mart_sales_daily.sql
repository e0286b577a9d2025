SELECT placed_date AS date, country, currency, primary_category,
       count(*) AS total_orders,
       sum(order_total::DECIMAL(18, 2))::DOUBLE AS total_revenue,
       avg(order_total::DECIMAL(18, 2)) AS avg_order_value,
       sum(total_items)::BIGINT AS total_items_sold,
       avg(days_to_deliver) AS avg_days_to_deliver
FROM $fct_orders
WHERE status = 'delivered'
GROUP BY ALL
