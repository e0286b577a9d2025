SELECT * EXCLUDE (payment_method, status),
       lower(payment_method) AS payment_method, lower(status) AS status
FROM raw_payments
