SELECT model, 'DEV' AS environment, schema_name,
       if(schema_name = 'MARTS', 'table', 'view') AS materialization, row_count
FROM (
    VALUES ('STAGING', 'stg_customers', (SELECT count(*) FROM raw_customers)),
           ('STAGING', 'stg_products', (SELECT count(*) FROM raw_products)),
           ('STAGING', 'stg_orders', (SELECT count(*) FROM raw_orders)),
           ('STAGING', 'stg_order_lines', (SELECT count(*) FROM raw_order_lines)),
           ('STAGING', 'stg_payments', (SELECT count(*) FROM raw_payments)),
           ('INTERMEDIATE', 'int_orders_enriched', (SELECT count(*) FROM $int_orders_enriched)),
           ('INTERMEDIATE', 'int_customer_orders_summary',
            (SELECT count(*) FROM $int_customer_orders_summary)),
           ('MARTS', 'fct_orders', (SELECT count(*) FROM $fct_orders)),
           ('MARTS', 'dim_customers', (SELECT count(*) FROM $dim_customers)),
           ('MARTS', 'mart_sales_daily', (SELECT count(*) FROM $mart_sales_daily))
) models (schema_name, model, row_count)
