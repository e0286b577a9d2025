SELECT customer_id, first_name, last_name, country, currency, city, registered_at, is_active,
       lower(email) AS email
FROM raw_customers
