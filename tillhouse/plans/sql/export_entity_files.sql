SELECT entity, row_count, distinct_ids, money::DOUBLE AS money_checksum
FROM (
    SELECT 'customers', count(*), count(DISTINCT customer_id), NULL FROM raw_customers
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_id), sum(base_price_usd::DECIMAL(18, 2))
    FROM raw_products
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT order_id), NULL FROM raw_orders
    UNION ALL
    SELECT 'order_lines', count(*), count(DISTINCT order_line_id), sum(line_total::DECIMAL(18, 2))
    FROM raw_order_lines
    UNION ALL
    SELECT 'payments', count(*), count(DISTINCT payment_id), sum(amount::DECIMAL(18, 2))
    FROM raw_payments
) totals (entity, row_count, distinct_ids, money)
