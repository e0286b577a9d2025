SELECT DISTINCT * REPLACE (
    unit_price::DECIMAL(18, 2) AS unit_price, line_total::DECIMAL(18, 2) AS line_total
)
FROM raw_order_lines
