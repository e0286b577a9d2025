SELECT entity, rule, coalesce(severity, 'error') AS severity, checked, violations
FROM (
    SELECT * FROM $contract_check_master_data
    UNION ALL BY NAME SELECT 'orders' AS entity, * FROM $contract_check_orders
    UNION ALL BY NAME SELECT 'order_lines' AS entity, * FROM $contract_check_order_lines
    UNION ALL BY NAME SELECT 'payments' AS entity, * FROM $contract_check_payments
)
