WITH versions AS (
    SELECT DISTINCT order_id, update_id, extracted_at, struct_pack(
        customer_id, country, currency, status := lower(status), placed_at, delivered_at
    ) AS header
    FROM (FROM raw_orders UNION ALL BY NAME FROM order_updates)
),
steps AS (
    SELECT header, lag(header) OVER history AS earlier
    FROM versions
    WINDOW history AS (PARTITION BY order_id ORDER BY extracted_at NULLS FIRST, update_id)
    QUALIFY update_id IS NOT NULL
)
SELECT earlier IS NULL AS is_new_order, earlier.status AS from_status, header.status AS to_status,
       count(*) AS updates,
       count(*) FILTER (earlier IS NOT DISTINCT FROM header) AS unchanged,
       count(earlier) FILTER (earlier.placed_at::DATE IS DISTINCT FROM header.placed_at::DATE)
           AS moved
FROM steps
GROUP BY 1, 2, 3
