SELECT line.*, customer_id, country, currency, status, placed_at, placed_at::DATE AS placed_date,
       product.category AS catalogue_category,
       line_total / CASE currency WHEN 'AUD' THEN 1.52 WHEN 'USD' THEN 1 WHEN 'GBP' THEN 0.79 END
           AS line_total_usd
FROM (SELECT DISTINCT * FROM $stg_order_lines) line
LEFT JOIN $_orders header ON header.order_id = line.order_id
LEFT JOIN raw_products product ON product.product_id = line.product_id
