SELECT country, count(*) AS orders, count(*) FILTER (status = 'cancelled') AS cancelled_orders,
       count(DISTINCT customer_id) AS buyers,
       count(DISTINCT customer_id) FILTER (placed > 1) AS repeat_buyers,
       cancelled_orders / orders AS cancellation_rate,
       repeat_buyers / nullif(buyers, 0) AS repeat_rate,
       cancellation_rate / 0.05 AS cancellation_vs_target, repeat_rate / 0.35 AS repeat_vs_target
FROM (SELECT *, count(*) OVER (PARTITION BY country, customer_id) AS placed FROM $_orders)
GROUP BY country
