SELECT country, day, orders AS actual_orders,
       avg(orders) FILTER (day BETWEEN '2024-10-04' AND '2024-10-31') OVER (PARTITION BY country)
           AS baseline_orders
FROM $daily_order_anomalies
QUALIFY day >= '2024-11-01'
