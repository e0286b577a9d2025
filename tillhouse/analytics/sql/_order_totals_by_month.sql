SELECT month, currency, list(total::DOUBLE) AS totals
FROM (
    SELECT order_id, month, currency, sum(line_total) AS total FROM $_delivered_lines GROUP BY ALL
)
WHERE total IS NOT NULL
GROUP BY ALL
