SELECT country, month, count(*) AS orders, count(days) AS measured_orders, avg(days) AS avg_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2]::INTEGER AS median_days,
       list(days ORDER BY days NULLS LAST)[(count(days) * 9 + 9) // 10]::INTEGER AS p90_days,
       count(*) FILTER (days > 14) AS late_orders,
       late_orders / nullif(measured_orders, 0) AS late_share
FROM (
    SELECT country, date_trunc('month', placed_at)::DATE AS month,
           delivered_at::DATE - placed_at::DATE AS taken, if(taken >= 0, taken, NULL) AS days
    FROM $_orders
    WHERE status = 'delivered'
)
GROUP BY country, month
