-- Zero-coded keys per reading date.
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
SELECT price_date,
       count(*) FILTER (WHERE raw_price = 0) AS unavailable_count,
       coalesce(string_agg(product, ', ' ORDER BY product COLLATE C) FILTER (WHERE raw_price = 0), '') AS unavailable_list
FROM daily GROUP BY price_date
