-- Last week's midpoint against the week before, on each Monday.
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
span AS (SELECT min(price_date) AS lo, max(price_date) AS hi FROM dates),
full_weeks AS (
    SELECT CAST(g.week_start AS DATE) AS week_start
    FROM span, generate_series(span.lo + CAST((8 - isodow(span.lo)) % 7 AS INTEGER), span.hi - 6, INTERVAL 7 DAY) AS g(week_start)
),
f AS (
    SELECT w.week_start, w.week_start + 6 AS week_end, coalesce(t.n, 0) AS matched_products, t.st, t.et,
           CASE WHEN w.week_start NOT IN (SELECT price_date FROM dates)
                  OR (w.week_start + 6) NOT IN (SELECT price_date FROM dates) THEN 'no_data'
                WHEN coalesce(t.n, 0) = 0 OR t.st = 0 THEN 'no_match' ELSE 'ok' END AS status
    FROM full_weeks w LEFT JOIN wk_totals t USING (week_start)),
g AS (SELECT *, CASE WHEN status = 'ok' THEN round_even((((st) + (et)) * 100)::HUGEINT / 2.0, 0) / 100.0 + 0.0 END AS midpoint FROM f)
SELECT l.week_start + 7 AS report_date,
       CAST(weekofyear(l.week_start) AS INTEGER) AS week_label, CAST(weekofyear(p.week_start) AS INTEGER) AS prior_label,
       l.midpoint AS last_midpoint, p.midpoint AS prior_midpoint,
       l.matched_products AS last_matched, p.matched_products AS prior_matched,
       CASE WHEN l.status = 'ok' AND p.status = 'ok' THEN round_even((l.midpoint::DOUBLE / p.midpoint::DOUBLE - 1) * 100, 2) + 0.0 END AS pct,
       CASE WHEN l.status = 'ok' AND p.status = 'ok' THEN
            CASE WHEN (round_even((l.midpoint::DOUBLE / p.midpoint::DOUBLE - 1) * 100, 2) + 0.0) < 0 THEN 'down' ELSE 'up' END END AS direction
FROM g l JOIN g p ON p.week_start = l.week_start - 7
