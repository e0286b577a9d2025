SELECT order_id, header.customer_id, placed_at,
       CASE WHEN update_id IS NOT NULL THEN 'update'
            WHEN account.customer_id IS NOT NULL THEN 'raw'
            ELSE 'none' END AS version_source,
       update_id, last_name, email, city, is_active
FROM $_orders header
LEFT JOIN $_customer_versions account
       ON account.customer_id = header.customer_id
      AND (extracted_at IS NULL OR extracted_at <= placed_at)
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY extracted_at DESC NULLS LAST, update_id DESC
) = 1
