SELECT order_id, currency, total::DOUBLE AS amount, count(*) AS charges,
       count(*) FILTER (status = 'refunded') AS refunded_charges,
       min(paid_at) AS first_paid_at, max(paid_at) AS last_paid_at,
       (total * greatest(count(*) FILTER (status = 'completed') - due, 0))::DOUBLE AS owed
FROM $_payments payment
JOIN (
    SELECT order_id, sum(line_total) AS total,
           if(order_id IN (SELECT order_id FROM $_orders WHERE status = 'cancelled'), 0, 1) AS due
    FROM $_lines
    GROUP BY order_id
) USING (order_id)
WHERE status IN ('completed', 'refunded') AND payment.amount = total AND total > 0
GROUP BY order_id, currency, total, due
HAVING count(*) > 1
