SELECT cohort_month, date_diff('month', cohort_month, placed_at)::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       active_customers / cohort_size AS retention_rate
FROM $_cohorts JOIN raw_orders USING (customer_id)
WHERE placed_at >= cohort_month
GROUP BY 1, 2, 3
