SELECT DISTINCT order_id, product_id FROM $_delivered_lines WHERE product_id IS NOT NULL
