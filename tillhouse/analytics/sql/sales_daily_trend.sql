WITH daily AS (
    SELECT currency, day, count(order_id) AS orders, coalesce(sum(total), 0) AS total
    FROM (SELECT unnest(['AUD', 'USD', 'GBP']) AS currency, day FROM $_days)
    LEFT JOIN (SELECT *, placed_at::DATE AS day FROM $_valued_orders WHERE status = 'delivered')
    USING (currency, day)
    GROUP BY ALL
)
SELECT currency, today.day, today.orders, today.total::DOUBLE AS revenue,
       sum(past.total) FILTER (today.day - past.day < 7)::DOUBLE AS revenue_7d,
       sum(past.total) FILTER (today.day - past.day < 28)::DOUBLE AS revenue_28d,
       sum(past.total) FILTER (year(today.day) = year(past.day))::DOUBLE AS revenue_ytd,
       sum(past.total) FILTER (today.day - past.day = 364)::DOUBLE AS revenue_year_ago
FROM daily today JOIN daily past USING (currency)
WHERE past.day <= today.day
GROUP BY 1, 2, 3, 4
