SELECT * EXCLUDE (status), lower(status) AS status
FROM raw_orders
