SELECT DISTINCT * REPLACE (lower(email) AS email)
FROM (FROM raw_customers UNION ALL BY NAME FROM customer_updates)
