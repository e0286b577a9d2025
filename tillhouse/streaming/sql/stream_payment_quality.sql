SELECT paid_at::DATE AS day, count(*) AS row_count,
       count(*) - count(DISTINCT payment_id) AS repeated_rows,
       count(*) FILTER (
           order_id IS NULL OR amount IS NULL OR payment_method IS NULL OR status IS NULL
       ) AS null_rows,
       count(*) FILTER (payment_method NOT IN ('credit_card', 'debit_card', 'paypal'))
           AS bad_method_rows,
       count(*) FILTER (status NOT IN ('completed', 'refunded')) AS bad_status_rows,
       count(order_id) FILTER (order_id NOT IN (SELECT order_id FROM raw_orders)) AS orphan_rows
FROM $stg_payments
GROUP BY 1
