-- Each distinct reading with its key's first usable price of the day.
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
SELECT DISTINCT k.reading_id, k.price_date, k.product, d.raw_price AS first_price,
       coalesce(d.raw_price <> 0, false) AS matched
FROM keyed k JOIN daily d USING (price_date, product)
