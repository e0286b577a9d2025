SELECT customer_id, country, nullif(lower(trim(COLUMNS('_name|city|email'), ' ')), '')
FROM $_customers
