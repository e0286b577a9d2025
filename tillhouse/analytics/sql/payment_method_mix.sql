SELECT *, refunded_payments / payments AS refund_rate,
       payments / sum(payments) OVER (PARTITION BY month, currency) AS method_share
FROM (
    SELECT date_trunc('month', paid_at)::DATE AS month, currency, payment_method,
           count(*) AS payments, count(*) FILTER (status = 'refunded') AS refunded_payments,
           coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS completed_amount,
           coalesce(sum(amount) FILTER (status = 'refunded'), 0)::DOUBLE AS refunded_amount
    FROM $_payments
    WHERE status IN ('completed', 'refunded')
    GROUP BY 1, 2, 3
)
