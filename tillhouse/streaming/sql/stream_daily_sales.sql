SELECT placed_at::DATE AS day, country, currency, category, count(*) AS lines,
       coalesce(sum(quantity), 0)::BIGINT AS items_sold,
       coalesce(sum(line_total), 0)::DOUBLE AS revenue
FROM $_delivered_lines
GROUP BY 1, 2, 3, 4
