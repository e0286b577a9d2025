SELECT * FROM (VALUES ('AUD', 1.52), ('USD', 1.00), ('GBP', 0.79)) rates (currency, rate)
