WITH accounts AS (
    SELECT *, first_name || ' ' || last_name AS name FROM $_cleaned_customers
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b,
       (a.name <> b.name)::INTEGER AS distance, (a.email = b.email) IS TRUE AS same_email
FROM accounts a JOIN accounts b USING (country, city)
WHERE a.customer_id < b.customer_id
  AND abs(length(a.name) - length(b.name)) <= 1
  AND list_bool_or([
      left(a.name, same) = left(b.name, same) AND (
          substr(a.name, same + 2) IN (substr(b.name, same + 2), substr(b.name, same + 1))
          OR substr(a.name, same + 1) = substr(b.name, same + 2)
      )
      FOR same IN range(length(a.name) + 1)
  ])
