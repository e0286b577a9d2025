SELECT header.*, coalesce(total, 0) AS total
FROM $_orders header
LEFT JOIN (SELECT order_id, sum(line_total) AS total FROM $_lines GROUP BY 1) USING (order_id)
