WITH states AS (
    SELECT customer_id, extracted_at, struct_pack(
        first_name, last_name, email, country, currency, city, registered_at, is_active
    ) AS account
    FROM $_customer_versions
    QUALIFY row_number() OVER (PARTITION BY customer_id, extracted_at ORDER BY update_id DESC) = 1
),
changes AS (
    FROM states
    QUALIFY account IS DISTINCT FROM lag(account) OVER (
        PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST
    )
)
SELECT customer_id, row_number() OVER history::INTEGER AS version, account.*,
       extracted_at AS valid_from, lead(extracted_at) OVER history AS valid_to,
       valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY extracted_at NULLS FIRST)
