-- Distinct reading rows.
SELECT DISTINCT reading_id, observed_at, price_date, product, price FROM price_readings
