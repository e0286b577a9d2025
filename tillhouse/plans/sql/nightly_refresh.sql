WITH totals (mart, row_count, revenue) AS (
    SELECT 'fct_orders', count(*), sum(order_total::DECIMAL(18, 2)) FROM $fct_orders
    UNION ALL
    SELECT 'dim_customers', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM $dim_customers
    UNION ALL
    SELECT 'mart_sales_daily', count(*), sum(total_revenue::DECIMAL(18, 2)) FROM $mart_sales_daily
)
SELECT mart, row_count, coalesce(revenue, 0)::DOUBLE AS revenue_checksum,
       count(*) AS tests_run, count(*) FILTER (failures > 0) AS tests_failed
FROM totals JOIN $dq_model_report ON model = mart
GROUP BY ALL
