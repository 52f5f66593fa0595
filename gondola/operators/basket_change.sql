-- Basket change and midpoint per period, with status.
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
matched AS (
    SELECT p.period_id, s.product, s.price AS start_price, e.price AS end_price
    FROM report_periods p
    JOIN priced s ON s.price_date = p.start_date
    JOIN priced e ON e.price_date = p.end_date AND e.product = s.product
),
totals AS (
    SELECT period_id, count(*) AS n, sum(start_price) AS st, sum(end_price) AS et
    FROM matched GROUP BY period_id
),
figs AS (
    SELECT p.period_id, p.start_date, p.end_date,
           coalesce(t.n, 0) AS matched_products,
           CASE WHEN coalesce(t.n, 0) > 0 THEN CAST(t.st AS DECIMAL(38,2)) END AS start_total,
           CASE WHEN coalesce(t.n, 0) > 0 THEN CAST(t.et AS DECIMAL(38,2)) END AS end_total,
           CASE WHEN p.start_date IS NULL OR p.end_date IS NULL
                  OR p.start_date NOT IN (SELECT price_date FROM dates)
                  OR p.end_date NOT IN (SELECT price_date FROM dates) THEN 'no_data'
                WHEN coalesce(t.n, 0) = 0 OR t.st = 0 THEN 'no_match'
                ELSE 'ok' END AS status
    FROM report_periods p LEFT JOIN totals t USING (period_id)
)
SELECT period_id, start_date, end_date, matched_products,
       CASE WHEN status = 'ok' THEN round_even((end_total::DOUBLE / start_total::DOUBLE - 1) * 100, 2) + 0.0 END AS change_pct,
       CASE WHEN status = 'ok' THEN round_even((((start_total) + (end_total)) * 100)::HUGEINT / 2.0, 0) / 100.0 + 0.0 END AS midpoint,
       status
FROM figs
