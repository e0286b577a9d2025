WITH buyers AS (
    SELECT account.country, list(placed_at::DATE ORDER BY placed_at) AS dates
    FROM $_orders JOIN $_customers account USING (customer_id)
    WHERE placed_at < '2025-01-01'
    GROUP BY customer_id, account.country
),
waits AS (
    SELECT country, (coalesce(dates[2], DATE '2025-01-01') - dates[1])::INTEGER AS days,
           sum(count(*)) OVER (PARTITION BY country ORDER BY days DESC)::BIGINT AS at_risk,
           count(dates[2]) AS reordered, count(*) - reordered AS censored
    FROM buyers
    GROUP BY 1, 2
)
SELECT *, product(1 - reordered / at_risk) OVER (PARTITION BY country ORDER BY days) AS survival
FROM waits
