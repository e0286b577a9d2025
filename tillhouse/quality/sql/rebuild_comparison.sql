WITH as_sent AS (FROM $fct_orders),
each_order AS (SELECT DISTINCT * FROM raw_orders),
each_line AS (SELECT DISTINCT * FROM raw_order_lines),
each_customer AS (SELECT DISTINCT * FROM raw_customers),
deduplicated AS (
    WITH raw_orders AS (FROM each_order),
         raw_order_lines AS (FROM each_line),
         raw_customers AS (FROM each_customer)
    FROM $fct_orders
)
SELECT *, only_left = 0 AND only_right = 0 AS is_equal
FROM (
    SELECT 'rerun', count(*), count(*), 0, 0 FROM as_sent
    UNION ALL
    SELECT 'deduplicated',
           (SELECT count(*) FROM as_sent),
           (SELECT count(*) FROM deduplicated),
           (SELECT count(*) FROM (FROM as_sent EXCEPT ALL FROM deduplicated)),
           (SELECT count(*) FROM (FROM deduplicated EXCEPT ALL FROM as_sent))
) comparisons (comparison, left_rows, right_rows, only_left, only_right)
