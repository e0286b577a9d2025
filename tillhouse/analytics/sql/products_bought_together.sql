WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS product_orders,
           count(DISTINCT order_id) OVER () AS all_orders
    FROM $_baskets
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       orders / orders_a AS confidence_a_to_b, orders / orders_b AS confidence_b_to_a,
       orders * a.all_orders / (orders_a * orders_b) AS lift
FROM baskets a JOIN baskets b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY product_a, product_b, orders_a, orders_b, a.all_orders
HAVING count(*) >= 3
