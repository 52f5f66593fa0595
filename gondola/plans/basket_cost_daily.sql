WITH daily AS (
    SELECT price_date, lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product,
           arg_min(price, (observed_at, reading_id)) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price
    FROM price_readings GROUP BY ALL
),
basket AS (
    SELECT lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product,
           coalesce(arg_max({'p': portion}, catalog_row).p, 1) AS portion
    FROM basket_catalog GROUP BY ALL
),
priced AS (SELECT * FROM daily JOIN basket USING (product) WHERE price <> 0),
dates AS (SELECT DISTINCT price_date FROM price_readings),
grid AS (SELECT d.price_date, b.product FROM dates d CROSS JOIN basket b),
held AS (
    SELECT g.price_date, p.price_date AS priced_on, CAST(p.price AS DECIMAL(18,2)) * p.portion AS value
    FROM grid g ASOF JOIN priced p ON g.product = p.product AND g.price_date >= p.price_date
)
SELECT d.price_date, count(h.priced_on) AS products, count(*) FILTER (WHERE h.priced_on < d.price_date) AS carried,
       CAST(sum(value) AS DECIMAL(38,5)) AS cost
FROM dates d LEFT JOIN held h USING (price_date) GROUP BY d.price_date
