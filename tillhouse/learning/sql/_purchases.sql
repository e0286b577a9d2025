SELECT DISTINCT customer_id, product_id, placed_at < '2024-10-01' AS is_history
FROM $_delivered_lines SEMI JOIN raw_products USING (product_id)
WHERE customer_id IS NOT NULL AND placed_at IS NOT NULL
