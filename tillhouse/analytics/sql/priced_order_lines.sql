SELECT order_line_id, order_id, product_id, currency, quantity::INTEGER AS quantity,
       price::DOUBLE AS unit_price, (price * quantity)::DOUBLE AS line_total,
       (stored - price)::DOUBLE AS price_difference
FROM (
    SELECT order_line_id, order_id, product_id, currency, quantity, unit_price AS stored,
           round(base_price_usd::DECIMAL(19, 2) * rate, 2) AS price
    FROM $_lines
    LEFT JOIN $_orders USING (order_id)
    LEFT JOIN raw_products USING (product_id)
    LEFT JOIN $_rates USING (currency)
)
