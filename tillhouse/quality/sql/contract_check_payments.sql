WITH rules_kept AS (
    SELECT count(*) OVER (PARTITION BY payment_id) = 1 AS id_unique,
           header.order_id IS NOT NULL AS order_known,
           if(order_known, header.status IS NOT DISTINCT FROM 'delivered', NULL) AS order_delivered,
           if(order_known, amount IS NOT NULL AND paid = total, NULL) AS amount_matches_lines,
           if(order_known, payment.currency IS NOT DISTINCT FROM header.currency, NULL)
               AS currency_matches_order,
           payment_method IN ('credit_card', 'debit_card', 'paypal') AS method_accepted,
           payment.status IN ('completed', 'refunded') AS status_accepted
    FROM $stg_payments payment
    LEFT JOIN $_valued_orders header ON header.order_id = payment.order_id
    LEFT JOIN (SELECT order_id, sum(amount) AS paid FROM $_payments GROUP BY 1) received
           ON received.order_id = payment.order_id
)
SELECT * FROM $_rule_counts
