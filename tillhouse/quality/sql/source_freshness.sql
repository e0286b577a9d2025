SELECT source, newest_at,
       date_diff('microsecond', newest_at, TIMESTAMP '2025-01-02') / 3.6e9 AS age_hours,
       CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 48 THEN 'warn' ELSE 'error' END
           AS status
FROM (
    SELECT 'customers', max(registered_at) FROM raw_customers
    UNION ALL SELECT 'orders', max(placed_at) FROM raw_orders
    UNION ALL SELECT 'payments', max(paid_at) FROM raw_payments
) newest (source, newest_at)
