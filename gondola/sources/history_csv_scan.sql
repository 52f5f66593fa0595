-- Stored long rows with status-coded prices.
SELECT load_id, price_date, product,
       CASE WHEN CASE WHEN price IS NULL OR isnan(price) THEN 'missing' WHEN price = 0 THEN 'zero' ELSE 'ok' END = 'ok' THEN CAST(price AS DECIMAL(18,2)) END AS price,
       CASE WHEN price IS NULL OR isnan(price) THEN 'missing' WHEN price = 0 THEN 'zero' ELSE 'ok' END AS status
FROM loaded_history
