WITH accounts AS (
    SELECT order_id, header.order_id IS NOT NULL AS has_header, header.status AS order_status,
           count(payment_id) AS payments, coalesce(sum(amount), 0) AS received,
           count(payment_id) FILTER (payment.currency IS DISTINCT FROM header.currency)
               AS foreign_payments
    FROM $_orders header FULL JOIN $_payments payment USING (order_id)
    WHERE order_id IS NOT NULL
    GROUP BY ALL
),
balances AS (
    SELECT accounts.*, coalesce(sum(line_total), 0) AS due
    FROM accounts LEFT JOIN $_lines USING (order_id)
    GROUP BY ALL
)
SELECT order_id, order_status, due::DOUBLE AS order_total, payments, received::DOUBLE AS paid,
       (received - due)::DOUBLE AS difference,
       CASE WHEN NOT has_header THEN 'unknown_order'
            WHEN order_status IS DISTINCT FROM 'delivered'
                THEN if(payments > 0, 'unexpected_payment', 'not_due')
            WHEN payments = 0 THEN 'unpaid'
            WHEN foreign_payments > 0 THEN 'currency_mismatch'
            WHEN received < due THEN 'underpaid'
            WHEN received > due THEN 'overpaid'
            ELSE 'matched' END AS outcome
FROM balances
