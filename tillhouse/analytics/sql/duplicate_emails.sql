SELECT customer_id, email, country, count(*) OVER holders AS accounts,
       first(customer_id) OVER (holders ORDER BY registered_at NULLS LAST, customer_id)
           AS kept_customer_id,
       customer_id = kept_customer_id AS is_kept
FROM $_customers
WHERE email <> ''
WINDOW holders AS (PARTITION BY email)
QUALIFY accounts > 1
