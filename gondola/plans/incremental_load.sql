-- First reading of each new (date, key), NaN stored as NULL.
WITH keyed AS (
    SELECT reading_id, observed_at, price_date,
           lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product, price
    FROM price_readings
),
firsts AS (
    SELECT price_date, product, arg_min_null(CASE WHEN NOT isnan(price) THEN price END, (observed_at, reading_id)) AS price
    FROM keyed GROUP BY price_date, product
)
SELECT f.* FROM firsts f ANTI JOIN loaded_history h ON h.price_date = f.price_date AND h.product = f.product
