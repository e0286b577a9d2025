WITH declared AS (
    SELECT unnest(tables) AS table_name, column_name,
           CASE WHEN column_name IN ('order_total', 'num_items') THEN 'absent'
                WHEN ends_with(column_name, '_at') THEN 'timestamp'
                WHEN column_name = 'is_active' THEN 'boolean'
                WHEN column_name = 'quantity' THEN 'integer'
                WHEN column_name IN ('base_price_usd', 'unit_price', 'line_total') THEN 'float'
                ELSE 'string' END AS declared_type
    FROM (
        SELECT tables, unnest(column_names) AS column_name
        FROM (
            VALUES (['raw_customers'], ['customer_id', 'first_name', 'last_name', 'email',
                    'country', 'currency', 'city', 'registered_at', 'is_active']),
                   (['raw_products'], ['product_id', 'name', 'category', 'base_price_usd',
                    'is_active']),
                   (['raw_orders', 'landed_orders'], ['order_id', 'customer_id', 'country',
                    'currency', 'status', 'placed_at', 'delivered_at', 'order_total', 'num_items']),
                   (['raw_order_lines'], ['order_line_id', 'order_id', 'product_id',
                    'product_name', 'category', 'quantity', 'unit_price', 'line_total'])
        ) contracts (tables, column_names)
    )
),
nulls AS (
    SELECT table_name, column_name, count(*) AS n
    FROM (
        SELECT * FROM $_cells
        UNION ALL
        SELECT 'landed_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM landed_orders)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    )
    WHERE value IS NULL
    GROUP BY ALL
)
SELECT table_name, column_name, declared_type,
       CASE WHEN data_type IS NULL THEN 'absent'
            WHEN data_type = 'VARCHAR' THEN 'string'
            WHEN data_type LIKE 'TIMESTAMP%' THEN 'timestamp'
            WHEN data_type LIKE '%INT%' THEN 'integer'
            WHEN data_type = 'DOUBLE' THEN 'float'
            ELSE lower(data_type) END AS found_type,
       if(data_type IS NULL, NULL, coalesce(n, 0)) AS null_rows,
       CASE WHEN found_type <> declared_type THEN 'wrong_type'
            WHEN null_rows > 0 AND column_name <> 'delivered_at' THEN 'has_nulls'
            ELSE 'pass' END AS status
FROM declared
LEFT JOIN information_schema.columns USING (table_name, column_name)
LEFT JOIN nulls USING (table_name, column_name)
