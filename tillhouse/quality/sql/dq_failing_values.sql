SELECT * FROM $_staging_failures WHERE test <> 'not_null'
