WITH filled AS (
    SELECT account.* REPLACE (lower(email) AS email),
           avg_order_value, first_order_at, last_order_at, days_between_first_and_last_order,
           coalesce(COLUMNS('(total|delivered|cancelled)_(orders|revenue)'), 0),
           is_repeat_buyer IS TRUE AS is_repeat_buyer
    FROM raw_customers account
    LEFT JOIN $int_customer_orders_summary USING (customer_id)
)
SELECT *,
       CASE total_orders
           WHEN 0 THEN 'no_orders'
           WHEN 1 THEN 'one_time'
           ELSE if(total_revenue >= 500, 'high_value', 'repeat')
       END AS customer_segment
FROM filled
