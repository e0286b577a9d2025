WITH buyers AS (
    SELECT customer_id, currency,
           (DATE '2025-01-01' - max(placed_at)::DATE)::INTEGER AS recency_days,
           count(*) AS frequency, sum(total)::DOUBLE AS monetary
    FROM $_valued_orders JOIN $_rates USING (currency)
    WHERE status = 'delivered' AND placed_at < '2025-01-01' AND customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)
           ::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (peers ORDER BY frequency) - 1) // count(*) OVER peers)
           ::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (peers ORDER BY monetary) - 1) // count(*) OVER peers)
           ::INTEGER AS m_score
FROM buyers
WINDOW peers AS (PARTITION BY currency)
