WITH sales AS (
    SELECT currency, total AS once, coalesce(order_total::DECIMAL(18, 2), 0) AS as_sent,
           (SELECT count(*) FROM raw_orders WHERE order_id = sale.order_id) AS m,
           (SELECT greatest(count(*), 1) FROM raw_customers WHERE customer_id = sale.customer_id)
               AS k
    FROM $_valued_orders sale LEFT JOIN $order_totals USING (order_id)
    WHERE status = 'delivered'
)
SELECT currency, count(*) AS orders,
       sum(once)::DOUBLE AS true_revenue,
       sum(as_sent - once)::DOUBLE AS from_repeated_lines,
       sum(as_sent * (m - 1))::DOUBLE AS from_repeated_orders,
       sum(as_sent * m * (k - 1))::DOUBLE AS from_repeated_customers,
       sum(as_sent * m * k)::DOUBLE AS mart_revenue
FROM sales
GROUP BY currency
