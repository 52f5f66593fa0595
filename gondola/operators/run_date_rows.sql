-- Raw readings dated 2025-01-24.
SELECT reading_id, observed_at, price_date, product, price FROM price_readings WHERE price_date = DATE '2025-01-24'
