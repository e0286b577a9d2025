SELECT order_id, customer_id, country, currency, status, placed_at, delivered_at,
       days_to_deliver, days_since_registration, order_total, total_items, total_lines,
       category AS primary_category,
       placed_at::DATE::TIMESTAMP AS placed_date,
       placed_date - to_days(isodow(placed_at) - 1) AS placed_week,
       placed_date - to_days(day(placed_at) - 1) AS placed_month,
       (isodow(placed_at) % 7)::INTEGER AS placed_day_of_week,
       month(placed_at)::INTEGER AS placed_month_number,
       year(placed_at)::INTEGER AS placed_year
FROM $int_orders_enriched
LEFT JOIN $top_category USING (order_id)
