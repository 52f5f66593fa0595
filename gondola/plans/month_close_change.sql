-- Basket change from the first to the last day of each month.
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
months AS (SELECT DISTINCT CAST(date_trunc('month', price_date) AS DATE) AS month_start FROM dates),
mc AS (
    SELECT s.price_date AS month_start, count(*) AS n, sum(s.price) AS st, sum(e.price) AS et
    FROM priced s JOIN priced e ON e.price_date = last_day(s.price_date) AND e.product = s.product
    WHERE day(s.price_date) = 1 GROUP BY s.price_date
),
f AS (
    SELECT m.month_start, last_day(m.month_start) AS month_end, coalesce(mc.n, 0) AS matched_products, mc.st, mc.et,
           CASE WHEN m.month_start NOT IN (SELECT price_date FROM dates)
                  OR last_day(m.month_start) NOT IN (SELECT price_date FROM dates) THEN 'no_data'
                WHEN coalesce(mc.n, 0) = 0 OR mc.st = 0 THEN 'no_match' ELSE 'ok' END AS status
    FROM months m LEFT JOIN mc USING (month_start)
)
SELECT month_start, month_end, matched_products,
       CASE WHEN status = 'ok' THEN round_even((et::DOUBLE / st::DOUBLE - 1) * 100, 2) + 0.0 END AS change_pct,
       CASE WHEN status = 'ok' THEN round_even((((st) + (et)) * 100)::HUGEINT / 2.0, 0) / 100.0 + 0.0 END AS midpoint,
       status
FROM f
