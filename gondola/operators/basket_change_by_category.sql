WITH daily AS (
    SELECT price_date, lower(replace(replace(product, 'Â¢', '¢'), ' ', '_')) AS product,
           arg_min(price, (observed_at, reading_id)) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)) AS price
    FROM price_readings GROUP BY ALL
),
priced AS (SELECT price_date, product, CAST(price AS DECIMAL(18,2)) AS price FROM daily WHERE price <> 0),
categories AS (
    SELECT lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product,
           arg_max({'c': nullif(lower(trim(category, ' ')), '')}, line_id).c AS category
    FROM catalog_revision GROUP BY ALL
),
matched AS (
    SELECT p.period_id, coalesce(c.category, 'sin_categoria') AS category, s.price AS sp, e.price AS ep,
           sum(s.price) OVER (PARTITION BY p.period_id) AS whole
    FROM report_periods p
    JOIN priced s ON s.price_date = p.start_date
    JOIN priced e ON e.price_date = p.end_date AND e.product = s.product
    LEFT JOIN categories c ON c.product = s.product
)
SELECT period_id, category, count(*) AS matched_products,
       CAST(sum(sp) AS DECIMAL(38,2)) AS start_total, CAST(sum(ep) AS DECIMAL(38,2)) AS end_total,
       CASE WHEN sum(sp) <> 0 THEN round_even((sum(ep)::DOUBLE / sum(sp)::DOUBLE - 1) * 100, 2) + 0.0 END AS change_pct,
       round_even((sum(ep) - sum(sp))::DOUBLE / any_value(whole)::DOUBLE * 100, 2) + 0.0 AS contribution
FROM matched WHERE whole <> 0 GROUP BY period_id, category
