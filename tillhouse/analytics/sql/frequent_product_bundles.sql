WITH RECURSIVE baskets AS (FROM $_baskets),
bundles (bundle, last, products, holders) AS (
    SELECT product_id, product_id, 1, list(order_id) FROM baskets GROUP BY product_id
    UNION ALL
    SELECT bundle || ',' || product_id, product_id, products + 1, list(order_id)
    FROM (SELECT bundle, last, products, unnest(holders) AS order_id FROM bundles)
    JOIN baskets USING (order_id)
    WHERE product_id > last
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5
)
SELECT bundle, products, len(holders) AS orders,
       len(holders) / (SELECT count(DISTINCT order_id) FROM baskets) AS support
FROM bundles
WHERE products >= 3
