SELECT product_id, name AS product_name, category, base_price_usd, is_active
FROM raw_products
