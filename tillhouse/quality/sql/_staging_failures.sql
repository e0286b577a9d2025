WITH staged AS (
    SELECT replace(table_name, 'raw_', 'stg_') AS model,
           if(cell.column_name = 'name', 'product_name', cell.column_name) AS column_name,
           if(cell.column_name IN ('email', 'status', 'payment_method'),
              lower(cell.value), cell.value) AS value,
           count(*) AS row_count
    FROM $_cells cell
    GROUP BY 1, 2, 3
),
parent_ids AS (
    SELECT column_name, value, true AS is_known
    FROM staged
    WHERE model = 'stg_' || replace(column_name, '_id', 's')
)
SELECT model, column_name, test, value, row_count
FROM $_staging_tests
JOIN staged USING (model, column_name)
LEFT JOIN parent_ids USING (column_name, value)
WHERE CASE test
          WHEN 'not_null' THEN value IS NULL
          WHEN 'unique' THEN value IS NOT NULL AND row_count > 1
          WHEN 'accepted_values' THEN NOT list_contains(accepted, value)
          WHEN 'relationships' THEN value IS NOT NULL AND is_known IS NULL
      END
