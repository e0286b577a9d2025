WITH rules_kept AS (
    SELECT count(*) OVER (PARTITION BY order_id) = 1 AS id_unique,
           if(header.customer_id IS NULL, NULL, account.customer_id IS NOT NULL) AS customer_known,
           header.country IN ('AU', 'US', 'UK') AS country_accepted,
           header.currency IN ('AUD', 'USD', 'GBP') AS currency_accepted,
           status IN ('delivered', 'cancelled') AS status_accepted,
           placed_at >= registered_at AS placed_after_registration,
           (status = 'delivered') = (delivered_at IS NOT NULL) AS delivered_at_matches_status,
           delivered_at > placed_at AS delivered_after_placed,
           delivered_at::DATE - placed_at::DATE BETWEEN 2 AND 14 AS delivery_2_to_14_days,
           EXISTS (FROM raw_order_lines line WHERE line.order_id = header.order_id) AS has_lines
    FROM $stg_orders header
    LEFT JOIN $_customers account ON account.customer_id = header.customer_id
)
SELECT rule, if(rule = 'delivery_2_to_14_days', 'warn', 'error') AS severity, checked, violations
FROM $_rule_counts
