SELECT order_id,
       sum(line_total::DECIMAL(18, 2))::DOUBLE AS order_total,
       sum(quantity)::BIGINT AS total_items,
       count(*) AS total_lines
FROM raw_order_lines
WHERE order_id IS NOT NULL
GROUP BY order_id
