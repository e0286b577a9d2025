SELECT order_id, copies,
       list_filter([
           if((header.country IN ('AU', 'US', 'UK') AND header.currency IN ('AUD', 'USD', 'GBP')
               AND status IN ('delivered', 'cancelled')) IS NOT TRUE, 'bad_code', NULL),
           if(status = 'delivered' AND delivered_at IS NULL
              OR (status IS DISTINCT FROM 'delivered') AND delivered_at IS NOT NULL
              OR delivered_at <= placed_at, 'bad_delivery', NULL),
           if(placed_at < registered_at, 'before_registration', NULL),
           if(placed_at IS NULL, 'no_placed_at', NULL),
           if(account.customer_id IS NULL, 'unknown_customer', NULL)
       ], lambda reason: reason IS NOT NULL) AS reasons,
       len(reasons) = 0 AS is_accepted
FROM (SELECT *, count(*) AS copies FROM $stg_orders GROUP BY ALL) header
LEFT JOIN $_customers account ON account.customer_id = header.customer_id
