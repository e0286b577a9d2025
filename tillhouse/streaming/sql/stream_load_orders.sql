SELECT *, placed_at::DATE AS placed_date FROM $_orders
