WITH here AS (
    SELECT price_date, lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product,
           arg_min(price, (observed_at, reading_id)) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price
    FROM price_readings GROUP BY ALL
),
there AS (
    SELECT price_date, product, CASE WHEN NOT isnan(price) THEN price END AS price
    FROM loaded_history QUALIFY row_number() OVER (PARTITION BY price_date, product ORDER BY load_id) = 1
)
SELECT coalesce(h.price_date, t.price_date) AS price_date, coalesce(h.product, t.product) AS product,
       CASE WHEN t.product IS NULL THEN 'not_loaded' WHEN h.product IS NULL THEN 'not_read' ELSE 'differs' END AS kind,
       h.price AS local_price, t.price AS remote_price
FROM here h FULL JOIN there t ON h.price_date = t.price_date AND h.product = t.product
WHERE h.product IS NULL OR t.product IS NULL OR h.price IS DISTINCT FROM t.price
