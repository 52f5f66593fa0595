-- Keys with no usable value per reading date.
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
)
SELECT price_date, count(*) AS products, count(*) FILTER (WHERE raw_price IS NULL) AS missing,
       count(*) FILTER (WHERE raw_price IS NULL) = 0 AS passed
FROM daily GROUP BY price_date
