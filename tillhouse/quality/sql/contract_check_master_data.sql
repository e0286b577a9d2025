(
    WITH rules_kept AS (
        SELECT count(*) OVER (PARTITION BY customer_id) = 1 AS id_unique,
               if(email IS NULL, NULL, count(*) OVER (PARTITION BY email) = 1) AS email_unique,
               country IN ('AU', 'US', 'UK') AS country_accepted,
               currency IN ('AUD', 'USD', 'GBP') AS currency_accepted,
               country || '/' || currency IN ('AU/AUD', 'US/USD', 'UK/GBP')
                   AS currency_matches_country,
               year(registered_at) IN (2023, 2024) AS registered_in_range
        FROM $stg_customers
    )
    SELECT 'customers' AS entity, * FROM $_rule_counts
)
UNION ALL
(
    WITH rules_kept AS (
        SELECT count(*) OVER (PARTITION BY product_id) = 1 AS id_unique,
               category IN ('Kitchen', 'Personal Care', 'Accessories', 'Electronics',
                            'Stationery', 'Home', 'Fitness', 'Clothing') AS category_accepted,
               base_price_usd BETWEEN 5 AND 120 AS price_in_range
        FROM raw_products
    )
    SELECT 'products' AS entity, * FROM $_rule_counts
)
