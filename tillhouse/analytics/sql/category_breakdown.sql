SELECT category, currency, count(DISTINCT order_id) AS orders, count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue,
       revenue / nullif(sum(sum(line_total)) OVER (PARTITION BY currency), 0) AS revenue_share
FROM $_delivered_lines
GROUP BY category, currency
