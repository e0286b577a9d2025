WITH days AS (
    SELECT day, count(order_id) AS orders,
           (1 + 0.4 * sin(pi() * (dayofyear(day) - 80) / 365))
           * (1 + 3 * exp(-0.5 * pow(dayofyear(day) - 330, 2) / 25))
           * if(isodow(day) >= 6, 1.15, 1) AS weight
    FROM $_days LEFT JOIN $_orders ON placed_at::DATE = day
    GROUP BY day
)
SELECT day, weight, weight / sum(weight) OVER () AS expected_share, orders,
       orders / nullif(sum(orders) OVER (), 0) AS actual_share,
       expected_share * sum(orders) OVER () AS expected_orders
FROM days
