"""Catalog descriptions of models and columns. Columns with the same name share a description."""

MODEL_DESCRIPTIONS = {
    "stg_customers": "One row per customer, or several if it was sent more than once.",
    "stg_products": "One row per product of the catalogue.",
    "stg_orders": "One row per order, or several if it was sent more than once. Without totals.",
    "stg_order_lines": "One row per order line, or several if it was sent more than once.",
    "stg_payments": "One row per payment, or several if it was sent more than once.",
    "int_orders_enriched": "One row per order, with customer and totals. Resent rows repeat it.",
    "int_customer_orders_summary": "One row per customer, for each market that they ordered in.",
    "fct_orders": "One row per order, partitioned by placed_month. Resent rows repeat it.",
    "fct_order_lines": "One row per order line, with its order and its product's listed category.",
    "dim_customers": "One row per customer, and one more for each further market they ordered in.",
    "mart_sales_daily": "One row per day, country, currency and primary category. Delivered only.",
}

COLUMN_DESCRIPTIONS = {
    "customer_id": "The id of the account.",
    "product_id": "The id of the product.",
    "order_id": "The id of the order.",
    "order_line_id": "The id of the order line.",
    "payment_id": "The id of the payment.",
    "first_name": "The customer's given name.",
    "last_name": "The customer's family name.",
    "email": "The customer's address, in lower case.",
    "city": "The city of the customer.",
    "country": "The market: AU, US or UK.",
    "currency": "The local currency: AUD, USD or GBP.",
    "is_active": "Whether the account is open, or the product still on sale.",
    "status": "The state of the order or payment, in lower case.",
    "payment_method": "How it was paid, in lower case.",
    "product_name": "The name of the product. Several products may share one.",
    "category": "The category of the product; on a line, as it was when sold.",
    "catalogue_category": "The category that the catalogue lists; null for an unknown product.",
    "primary_category": "The category with the most revenue in the order.",
    "registered_at": "When the account was opened, in UTC.",
    "customer_registered_at": "When the account was opened, in UTC; null if it is unknown.",
    "placed_at": "When the order was placed, in UTC.",
    "delivered_at": "When the order arrived, in UTC; null until then.",
    "paid_at": "When the payment was made, in UTC.",
    "first_order_at": "When the earliest order was placed, in UTC.",
    "last_order_at": "When the latest order was placed, in UTC.",
    "date": "The day on which the orders were placed.",
    "placed_date": "The day on which the order was placed.",
    "placed_week": "The Monday of that week.",
    "placed_month": "The first day of that month.",
    "placed_day_of_week": "The weekday of the order, from 0 for Sunday to 6 for Saturday.",
    "placed_month_number": "The month of the order, from 1 to 12.",
    "placed_year": "The year of the order.",
    "days_to_deliver": "Midnights between placing and delivery.",
    "avg_days_to_deliver": "The mean number of midnights between placing and delivery.",
    "days_since_registration": "Midnights between opening the account and placing the order.",
    "days_between_first_and_last_order": "Midnights between the two; null without a second order.",
    "base_price_usd": "The catalogue price in USD.",
    "unit_price": "The price of one item, in local currency.",
    "line_total": "The price of the whole line, in local currency.",
    "line_total_usd": "The price of the whole line in USD; null without an exchange rate.",
    "amount": "What was charged, in local currency. A refunded payment keeps its amount.",
    "order_total": "The sum of the lines, in local currency; null without any.",
    "total_revenue": "The value of the delivered orders, in local currency.",
    "avg_order_value": "The mean value of the delivered orders that have one, in local currency.",
    "quantity": "The number of items on the line.",
    "total_items": "The quantities of all lines together; null without lines.",
    "total_items_sold": "The quantities of all lines of the orders together.",
    "total_lines": "The number of lines; null without any.",
    "total_orders": "The number of orders that the row covers.",
    "delivered_orders": "How many of the orders were delivered.",
    "cancelled_orders": "How many of the orders were cancelled.",
    "is_repeat_buyer": "Whether there is more than one order, cancelled ones included.",
    "customer_segment": "no_orders, one_time, repeat, or high_value for repeat revenue from 500.",
}
