-- Rows a date-level append adds to the store.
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
SELECT * FROM incoming WHERE price_date NOT IN (SELECT price_date FROM loaded_history)
