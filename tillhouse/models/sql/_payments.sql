SELECT DISTINCT * REPLACE (amount::DECIMAL(18, 2) AS amount) FROM $stg_payments
