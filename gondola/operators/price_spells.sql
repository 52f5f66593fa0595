WITH daily AS (
    SELECT price_date, lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product,
           arg_min(price, (observed_at, reading_id)) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price
    FROM price_readings GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY price_date) - row_number() OVER (PARTITION BY product, price ORDER BY price_date) AS run
    FROM daily WHERE price <> 0
),
spells AS (
    SELECT product, min(price_date) AS from_date, max(price_date) AS last_date, count(*) AS dates, price
    FROM numbered GROUP BY product, price, run
)
SELECT product, from_date, last_date, lead(from_date) OVER w AS next_date, dates, price, lag(price) OVER w AS previous_price
FROM spells WINDOW w AS (PARTITION BY product ORDER BY from_date)
