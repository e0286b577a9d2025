SELECT DISTINCT * REPLACE (lower(email) AS email) FROM raw_customers
