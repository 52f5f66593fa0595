-- Keys read on each period endpoint.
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
counts AS (SELECT price_date, count(*) AS n FROM hist GROUP BY price_date)
SELECT p.period_id, p.start_date, p.end_date, coalesce(s.n, 0) AS start_products, coalesce(e.n, 0) AS end_products,
       coalesce(s.n, 0) > 0 AND coalesce(e.n, 0) > 0 AS covered
FROM report_periods p LEFT JOIN counts s ON s.price_date = p.start_date LEFT JOIN counts e ON e.price_date = p.end_date
