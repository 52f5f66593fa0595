-- Priced daily rows weighted by the catalogue portion.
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
hist AS (
    SELECT price_date, product,
           CASE WHEN raw_price <> 0 THEN CAST(raw_price AS DECIMAL(18,2)) END AS price,
           CASE WHEN raw_price IS NULL THEN 'missing' WHEN raw_price = 0 THEN 'zero' ELSE 'ok' END AS status
    FROM daily
),
cat AS (
    SELECT product, arg_max(portion, catalog_row) AS portion FROM (
        SELECT catalog_row, portion, lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product FROM basket_catalog)
    GROUP BY product
)
SELECT h.price_date, h.product, h.price, CAST(h.price * coalesce(c.portion, 1) AS DECIMAL(28,5)) AS portion_price
FROM hist h LEFT JOIN cat c USING (product) WHERE h.status = 'ok'
