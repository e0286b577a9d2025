SELECT * REPLACE (lower(status) AS status)
FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC
) = 1
