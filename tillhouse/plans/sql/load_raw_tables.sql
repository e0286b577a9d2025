SELECT upper(table_name[5:]) AS table_name,
       max(row_count) AS rows_loaded,
       string_agg(upper(column_name), ',' ORDER BY ordinal_position) AS column_names,
       sum(null_rows)::BIGINT AS null_cells
FROM $raw_column_profile JOIN information_schema.columns USING (table_name, column_name)
GROUP BY 1
