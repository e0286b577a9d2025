SELECT date_trunc('month', placed_at)::DATE AS month, currency,
       count(*) FILTER (NOT is_current) AS reported_orders,
       count(*) FILTER (is_current) AS current_orders,
       coalesce(sum(total) FILTER (NOT is_current), 0)::DOUBLE AS reported_revenue,
       coalesce(sum(total) FILTER (is_current), 0)::DOUBLE AS current_revenue,
       coalesce(sum(if(is_current, total, -total)), 0)::DOUBLE AS restatement
FROM (
    SELECT *, false AS is_current FROM $_orders
    UNION ALL BY NAME
    SELECT *, true AS is_current FROM $upsert_orders
)
LEFT JOIN (SELECT order_id, sum(line_total) AS total FROM $_lines GROUP BY 1) USING (order_id)
WHERE status = 'delivered'
GROUP BY 1, 2
