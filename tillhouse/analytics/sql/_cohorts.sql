SELECT customer_id, date_trunc('month', registered_at)::DATE AS cohort_month,
       count(*) OVER (PARTITION BY cohort_month) AS cohort_size
FROM $_customers
WHERE registered_at IS NOT NULL
