WITH tests AS (
    SELECT model, unnest(column_names) AS column_name, test, accepted
    FROM (
        VALUES ('int_orders_enriched', 'unique', ['order_id'], NULL),
               ('int_orders_enriched', 'not_null',
                ['order_id', 'customer_id', 'order_total', 'status'], NULL),
               ('int_orders_enriched', 'accepted_values', ['status'], ['delivered', 'cancelled']),
               ('int_customer_orders_summary', 'unique', ['customer_id'], NULL),
               ('int_customer_orders_summary', 'not_null',
                ['customer_id', 'total_orders', 'total_revenue'], NULL),
               ('fct_orders', 'unique', ['order_id'], NULL),
               ('fct_orders', 'not_null',
                ['order_id', 'customer_id', 'order_total', 'status', 'placed_at'], NULL),
               ('fct_orders', 'accepted_values', ['status'], ['delivered', 'cancelled']),
               ('dim_customers', 'unique', ['customer_id'], NULL),
               ('dim_customers', 'not_null', ['customer_id', 'customer_segment'], NULL),
               ('dim_customers', 'accepted_values', ['customer_segment'],
                ['no_orders', 'one_time', 'repeat', 'high_value']),
               ('mart_sales_daily', 'not_null', ['date', 'country', 'total_revenue'], NULL)
    ) declared (model, test, column_names, accepted)
),
model_rows AS (
    SELECT 'int_orders_enriched' AS model, COLUMNS(*)::VARCHAR FROM $int_orders_enriched
    UNION ALL BY NAME
    SELECT 'int_customer_orders_summary' AS model, COLUMNS(*)::VARCHAR
    FROM $int_customer_orders_summary
    UNION ALL BY NAME
    SELECT 'fct_orders' AS model, COLUMNS(*)::VARCHAR FROM $fct_orders
    UNION ALL BY NAME
    SELECT 'dim_customers' AS model, COLUMNS(*)::VARCHAR FROM $dim_customers
    UNION ALL BY NAME
    SELECT 'mart_sales_daily' AS model, COLUMNS(*)::VARCHAR FROM $mart_sales_daily
),
counted AS (
    SELECT model, column_name, value, count(*) AS n
    FROM model_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE model)))
    GROUP BY ALL
)
SELECT model, column_name, test,
       CASE test
           WHEN 'not_null' THEN coalesce(sum(n) FILTER (value IS NULL), 0)
           WHEN 'unique' THEN count(value) FILTER (n > 1)
           ELSE count(value) FILTER (NOT list_contains(accepted, value))
       END::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN counted USING (model, column_name)
GROUP BY 1, 2, 3
