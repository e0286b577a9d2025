WITH rules_kept AS (
    SELECT count(*) OVER (PARTITION BY order_line_id) = 1 AS id_unique,
           if(line.order_id IS NULL, NULL, header.order_id IS NOT NULL) AS order_known,
           if(line.product_id IS NULL, NULL, product.product_id IS NOT NULL) AS product_known,
           quantity BETWEEN 1 AND 3 AS quantity_1_to_3,
           unit_price > 0 AS unit_price_positive,
           abs(unit_price::DECIMAL(30, 2) - base_price_usd::DECIMAL(30, 2) * rate) <= 0.005
               AS unit_price_converted,
           line_total::DECIMAL(30, 2) = quantity * unit_price::DECIMAL(19, 2) AS line_total_matches,
           product_name = name AS product_name_matches,
           line.category = product.category AS category_matches
    FROM raw_order_lines line
    LEFT JOIN $_orders header ON header.order_id = line.order_id
    LEFT JOIN raw_products product ON product.product_id = line.product_id
    LEFT JOIN $_rates USING (currency)
)
SELECT * FROM $_rule_counts
