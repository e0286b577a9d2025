SELECT month, currency,
       row_number() OVER (PARTITION BY month, currency ORDER BY total DESC, product_id)::INTEGER
           AS rank,
       product_id, name AS product_name, total::DOUBLE AS revenue, items_sold
FROM (
    SELECT month, currency, product_id, coalesce(sum(line_total), 0) AS total,
           coalesce(sum(quantity), 0)::BIGINT AS items_sold
    FROM $_delivered_lines
    WHERE product_id IS NOT NULL AND month IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN raw_products USING (product_id)
QUALIFY rank <= 10
