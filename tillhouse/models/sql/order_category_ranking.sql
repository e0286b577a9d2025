SELECT order_id, category, revenue::DOUBLE AS category_revenue,
       row_number() OVER best::INTEGER AS rn
FROM (
    SELECT order_id, category, sum(line_total::DECIMAL(18, 2)) AS revenue
    FROM raw_order_lines
    GROUP BY ALL
)
WINDOW best AS (PARTITION BY order_id ORDER BY revenue DESC NULLS FIRST, category NULLS LAST)
