SELECT country, count(*) AS customers, count(*) FILTER (placed > 0) AS buyers,
       count(*) FILTER (placed > 1) AS repeat_buyers,
       repeat_buyers / customers AS repeat_purchase_rate,
       repeat_buyers / nullif(buyers, 0) AS repeat_share_of_buyers
FROM (
    SELECT customer_id, account.country, count(order_id) AS placed
    FROM $_customers account LEFT JOIN $_orders USING (customer_id)
    GROUP BY ALL
)
GROUP BY country
