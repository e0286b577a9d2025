SELECT header.order_id, payment_id, placed_at, paid_at, amount::DOUBLE AS amount,
       payment_id IS NOT NULL AS is_matched
FROM $_orders header
LEFT JOIN $_payments payment
       ON payment.order_id = header.order_id
      AND paid_at BETWEEN placed_at AND placed_at + INTERVAL 24 HOURS
WHERE header.status = 'delivered' AND placed_at IS NOT NULL
