WITH judged_customers AS (
    SELECT *, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY is_valid, email ORDER BY registered_at, customer_id) > 1
            THEN 'duplicate_email'
    END AS reason
    FROM (
        SELECT DISTINCT *, (email IS NOT NULL AND registered_at IS NOT NULL
                            AND country IN ('AU', 'US', 'UK')
                            AND currency IN ('AUD', 'USD', 'GBP')) IS TRUE AS is_valid
        FROM $stg_customers
    )
), judged_products AS (
    SELECT product_id,
           if(product_name IS NOT NULL AND base_price_usd IS NOT NULL
              AND category IN ('Kitchen', 'Personal Care', 'Accessories', 'Electronics',
                               'Stationery', 'Home', 'Fitness', 'Clothing'),
              NULL, 'invalid') AS reason
    FROM $stg_products
), lines AS (
    SELECT DISTINCT order_line_id, order_id,
           order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
               AND unit_price IS NOT NULL AND line_total IS NOT NULL AS is_valid,
           product_id IN (SELECT product_id FROM judged_products WHERE reason IS NULL) AS is_listed
    FROM $stg_order_lines
), judged_orders AS (
    SELECT order_id, CASE
        WHEN header.customer_id IS NULL OR placed_at IS NULL
             OR (status IN ('delivered', 'cancelled')) IS NOT TRUE THEN 'invalid'
        WHEN buyer.customer_id IS NULL THEN 'orphan'
        WHEN (header.country = buyer.country AND header.currency = buyer.currency) IS NOT TRUE
            THEN 'customer_mismatch'
        WHEN (SELECT bool_and(lines.is_valid AND is_listed) FROM lines
              WHERE lines.order_id = header.order_id) IS NOT TRUE THEN 'incomplete'
    END AS reason
    FROM $_orders header
    LEFT JOIN judged_customers buyer
           ON buyer.customer_id = header.customer_id AND buyer.reason IS NULL
), kept_orders AS (
    SELECT order_id FROM judged_orders WHERE reason IS NULL
), judged (entity, entity_id, reason) AS (
    SELECT 'customers', customer_id, reason FROM judged_customers
    UNION ALL
    SELECT 'products', product_id, reason FROM judged_products
    UNION ALL
    SELECT 'orders', order_id, reason FROM judged_orders
    UNION ALL
    SELECT 'order_lines', order_line_id, CASE
        WHEN NOT is_valid THEN 'invalid'
        WHEN NOT is_listed OR order_id NOT IN (FROM kept_orders) THEN 'orphan'
    END
    FROM lines
    UNION ALL
    SELECT 'payments', payment_id, CASE
        WHEN (order_id IS NOT NULL AND amount IS NOT NULL AND status IN ('completed', 'refunded')
              AND payment_method IN ('credit_card', 'debit_card', 'paypal')) IS NOT TRUE
            THEN 'invalid'
        WHEN order_id NOT IN (FROM kept_orders) THEN 'orphan'
    END
    FROM $_payments
)
SELECT * FROM judged WHERE reason IS NOT NULL
