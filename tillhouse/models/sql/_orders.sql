SELECT DISTINCT * REPLACE (lower(status) AS status) FROM raw_orders
