SELECT * REPLACE (quantity::INTEGER AS quantity)
FROM raw_order_lines
