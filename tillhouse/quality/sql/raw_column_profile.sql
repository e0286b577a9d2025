WITH columns AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_')
),
counted AS (
    SELECT table_name, column_name,
           if(data_type = 'DOUBLE' AND value = '-0.0', '0.0', value) AS text, count(*) AS n
    FROM $_cells JOIN columns USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
       count(text) AS distinct_values,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_value_rows,
       max(length(text)) FILTER (data_type = 'VARCHAR')::INTEGER AS max_length
FROM columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY ALL
