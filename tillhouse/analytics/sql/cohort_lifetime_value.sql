SELECT *, sum(revenue_usd) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
              AS value_per_customer_usd
FROM (
    SELECT cohort_month, date_diff('month', cohort_month, placed_at)::INTEGER AS months_since,
           cohort_size, count(*) AS orders, fsum(total::DOUBLE / rate) AS revenue_usd
    FROM $_cohorts JOIN $_valued_orders USING (customer_id) JOIN $_rates USING (currency)
    WHERE status = 'delivered' AND placed_at >= cohort_month
    GROUP BY 1, 2, 3
)
