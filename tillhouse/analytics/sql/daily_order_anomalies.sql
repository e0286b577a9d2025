WITH daily AS (
    SELECT country, day, count(order_id) AS orders
    FROM (SELECT unnest(['AU', 'US', 'UK']) AS country, day FROM $_days)
    LEFT JOIN (SELECT *, placed_at::DATE AS day FROM $_orders) USING (country, day)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER recent = 28, median(orders) OVER recent, NULL) AS baseline,
       CASE WHEN coalesce(baseline, 0) = 0 THEN 'unknown'
            WHEN orders > 2 * baseline THEN 'spike'
            WHEN 2 * orders < baseline THEN 'drop'
            ELSE 'normal' END AS flag
FROM daily
WINDOW recent AS (PARTITION BY country ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
