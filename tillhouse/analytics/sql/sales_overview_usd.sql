SELECT CASE grouping(month, country, category)
           WHEN 0 THEN 'category' WHEN 1 THEN 'country' WHEN 3 THEN 'month' ELSE 'total'
       END AS level,
       month, country, category,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       coalesce(fsum(line_total::DOUBLE / rate), 0) AS revenue_usd
FROM $_delivered_lines JOIN $_rates USING (currency)
GROUP BY ROLLUP (month, country, category)
