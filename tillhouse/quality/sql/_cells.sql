WITH cells AS (
    SELECT 'raw_customers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_orders', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_order_lines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_order_lines)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_payments)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT * FROM cells
