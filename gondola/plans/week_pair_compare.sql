-- Numbered weeks of 2024 (from the first Monday), each against the week before.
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
wk_matched AS (
    SELECT s.price_date AS week_start, s.product, s.price AS start_price, e.price AS end_price
    FROM priced s JOIN priced e ON e.price_date = s.price_date + 6 AND e.product = s.product
    WHERE isodow(s.price_date) = 1
),
wk_totals AS (
    SELECT week_start, count(*) AS n, sum(start_price) AS st, sum(end_price) AS et FROM wk_matched GROUP BY week_start
),
first_monday AS (SELECT DATE '2024-01-01' + CAST((8 - isodow(DATE '2024-01-01')) % 7 AS INTEGER) AS m),
numbered AS (SELECT CAST(n AS INTEGER) AS week, m + CAST(7 * (n - 1) AS INTEGER) AS week_start FROM first_monday, range(1, 53) t(n)),
f AS (
    SELECT w.week_start, w.week_start + 6 AS week_end, coalesce(t.n, 0) AS matched_products, t.st, t.et,
           CASE WHEN w.week_start NOT IN (SELECT price_date FROM dates)
                  OR (w.week_start + 6) NOT IN (SELECT price_date FROM dates) THEN 'no_data'
                WHEN coalesce(t.n, 0) = 0 OR t.st = 0 THEN 'no_match' ELSE 'ok' END AS status
    FROM numbered w LEFT JOIN wk_totals t USING (week_start)),
g AS (
    SELECT n.week, CASE WHEN f.status = 'ok' THEN round_even((f.et::DOUBLE / f.st::DOUBLE - 1) * 100, 2) + 0.0 END AS chg,
           CASE WHEN f.status = 'ok' THEN round_even((((f.st) + (f.et)) * 100)::HUGEINT / 2.0, 0) / 100.0 + 0.0 END AS mid
    FROM numbered n JOIN f USING (week_start)
)
SELECT a.week AS week_a, b.week AS week_b, a.chg AS a_change_pct, a.mid AS a_midpoint, b.chg AS b_change_pct, b.mid AS b_midpoint,
       CASE WHEN a.mid IS NOT NULL AND b.mid IS NOT NULL THEN round_even((a.mid::DOUBLE / b.mid::DOUBLE - 1) * 100, 2) + 0.0 END AS change_pct
FROM g a JOIN g b ON b.week = a.week - 1
