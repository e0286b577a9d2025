SELECT product_id, count(*) AS lines FROM raw_order_lines WHERE product_id IS NOT NULL GROUP BY 1
