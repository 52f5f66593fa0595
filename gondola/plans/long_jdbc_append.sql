-- Run date 2025-01-24 rows the long table does not hold.
WITH keyed AS (
    SELECT reading_id, observed_at, price_date,
           lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product, price
    FROM price_readings
),
daily AS (
    SELECT price_date, product,
           arg_min(price, (observed_at, reading_id)) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS raw_price
    FROM keyed
    GROUP BY price_date, product
),
incoming AS (SELECT price_date, product, raw_price AS price FROM daily)
SELECT i.* FROM incoming i ANTI JOIN loaded_history h ON h.price_date = i.price_date AND h.product = i.product
WHERE i.price_date = DATE '2025-01-24'
