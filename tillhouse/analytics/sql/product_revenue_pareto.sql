SELECT currency, product_id, total::DOUBLE AS revenue, row_number() OVER best AS rank,
       sum(total) OVER best::DOUBLE AS cumulative_revenue,
       cumulative_revenue / nullif(sum(total) OVER (PARTITION BY currency), 0) AS cumulative_share
FROM (
    SELECT currency, product_id, coalesce(sum(line_total), 0) AS total
    FROM (SELECT unnest(['AUD', 'USD', 'GBP']) AS currency, product_id FROM raw_products)
    LEFT JOIN $_delivered_lines USING (currency, product_id)
    GROUP BY ALL
)
WINDOW best AS (PARTITION BY currency ORDER BY total DESC, product_id)
