WITH RECURSIVE accounts AS (FROM $_cleaned_customers),
links AS (
    SELECT a.customer_id AS near, b.customer_id AS far FROM accounts a JOIN accounts b USING (email)
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts a JOIN accounts b USING (first_name, last_name, city)
),
reached (customer_id, near) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, far FROM reached JOIN links USING (near)
)
SELECT customer_id, min(near) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
