SELECT model, unnest(column_names) AS column_name, test, accepted
FROM (
    VALUES ('stg_customers', 'unique', ['customer_id', 'email'], NULL),
           ('stg_customers', 'not_null',
            ['customer_id', 'email', 'country', 'currency', 'registered_at'], NULL),
           ('stg_customers', 'accepted_values', ['country'], ['AU', 'US', 'UK']),
           ('stg_customers', 'accepted_values', ['currency'], ['AUD', 'USD', 'GBP']),
           ('stg_products', 'unique', ['product_id'], NULL),
           ('stg_products', 'not_null',
            ['product_id', 'product_name', 'category', 'base_price_usd'], NULL),
           ('stg_products', 'accepted_values', ['category'],
            ['Kitchen', 'Personal Care', 'Accessories', 'Electronics',
             'Stationery', 'Home', 'Fitness', 'Clothing']),
           ('stg_orders', 'unique', ['order_id'], NULL),
           ('stg_orders', 'not_null', ['order_id', 'customer_id', 'status', 'placed_at'], NULL),
           ('stg_orders', 'accepted_values', ['status'], ['delivered', 'cancelled']),
           ('stg_orders', 'relationships', ['customer_id'], NULL),
           ('stg_order_lines', 'unique', ['order_line_id'], NULL),
           ('stg_order_lines', 'not_null',
            ['order_line_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'line_total'],
            NULL),
           ('stg_order_lines', 'relationships', ['order_id', 'product_id'], NULL),
           ('stg_payments', 'unique', ['payment_id'], NULL),
           ('stg_payments', 'not_null',
            ['payment_id', 'order_id', 'amount', 'payment_method', 'status'], NULL),
           ('stg_payments', 'accepted_values', ['payment_method'],
            ['credit_card', 'debit_card', 'paypal']),
           ('stg_payments', 'accepted_values', ['status'], ['completed', 'refunded']),
           ('stg_payments', 'relationships', ['order_id'], NULL)
) tests (model, test, column_names, accepted)
