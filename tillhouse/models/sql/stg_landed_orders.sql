WITH texts AS (
    SELECT DISTINCT unnest([placed_at, delivered_at]) AS landed FROM landed_orders
),
readings AS (
    SELECT landed,
           trim(landed, ' ') AS text,
           CASE WHEN text NOT LIKE '0000%' AND regexp_full_match(
                    text, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                THEN try_cast(text AS TIMESTAMP) END AS moment,
           moment IS NOT NULL OR coalesce(text, '') IN ('', 'NaT') AS readable
    FROM texts
)
SELECT order_id, customer_id, country, currency,
       placed.moment AS placed_at, delivered.moment AS delivered_at, lower(status) AS status,
       placed.readable AND delivered.readable AS is_readable
FROM landed_orders
JOIN readings placed ON placed.landed IS NOT DISTINCT FROM landed_orders.placed_at
JOIN readings delivered ON delivered.landed IS NOT DISTINCT FROM landed_orders.delivered_at
