WITH contents AS (
    SELECT order_id, sum(total) AS total, sum(items) AS items,
           first(category ORDER BY total DESC NULLS FIRST, category NULLS LAST) AS primary_category
    FROM (
        SELECT order_id, category, sum(line_total) AS total, sum(quantity) AS items
        FROM $_lines
        GROUP BY ALL
    )
    GROUP BY order_id
)
SELECT placed_at::DATE::TIMESTAMP AS date, country, currency, primary_category,
       count(*) AS total_orders, sum(total)::DOUBLE AS total_revenue,
       sum(items)::BIGINT AS total_items_sold
FROM $upsert_orders LEFT JOIN contents USING (order_id)
WHERE status = 'delivered'
GROUP BY ALL
