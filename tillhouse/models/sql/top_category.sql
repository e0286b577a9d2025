SELECT * FROM $order_category_ranking WHERE order_id IS NOT NULL AND rn = 1
