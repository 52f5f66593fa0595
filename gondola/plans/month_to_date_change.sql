-- Basket change from the 1st of the month to every reading date.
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
priced AS (SELECT price_date, product, price FROM hist WHERE status = 'ok'),
dates AS (SELECT DISTINCT price_date FROM hist),
mtd_matched AS (
    SELECT e.price_date AS report_date, e.product, s.price AS start_price, e.price AS end_price
    FROM priced e
    JOIN priced s ON s.price_date = CAST(date_trunc('month', e.price_date) AS DATE) AND s.product = e.product
),
mtd_totals AS (
    SELECT report_date, count(*) AS n, sum(start_price) AS st, sum(end_price) AS et
    FROM mtd_matched GROUP BY report_date
),
mtd AS (
    SELECT d.price_date AS report_date, CAST(date_trunc('month', d.price_date) AS DATE) AS start_date,
           coalesce(t.n, 0) AS matched_products, t.st, t.et,
           CASE WHEN CAST(date_trunc('month', d.price_date) AS DATE) NOT IN (SELECT price_date FROM dates) THEN 'no_data'
                WHEN coalesce(t.n, 0) = 0 OR t.st = 0 THEN 'no_match' ELSE 'ok' END AS status
    FROM dates d LEFT JOIN mtd_totals t ON t.report_date = d.price_date
)
SELECT report_date, start_date, matched_products,
       CASE WHEN status = 'ok' THEN round_even((et::DOUBLE / st::DOUBLE - 1) * 100, 2) + 0.0 END AS change_pct,
       CASE WHEN status = 'ok' THEN round_even((((st) + (et)) * 100)::HUGEINT / 2.0, 0) / 100.0 + 0.0 END AS midpoint,
       status
FROM mtd
