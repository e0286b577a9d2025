SELECT model, column_name, test,
       if(test IN ('unique', 'accepted_values'), count(row_count), coalesce(sum(row_count), 0))
           ::BIGINT AS failures,
       if(failures = 0, 'pass', 'fail') AS status
FROM $_staging_tests LEFT JOIN $_staging_failures USING (model, column_name, test)
GROUP BY 1, 2, 3
