-- Every catalogue line for every run date, with its route and earliest stored page.
WITH run AS (SELECT DISTINCT price_date FROM product_pages),
chosen AS (
    SELECT price_date, url, arg_min(page_id, (fetched_at, page_id)) AS page_id
    FROM product_pages WHERE html IS NOT NULL
    GROUP BY price_date, url
)
SELECT r.price_date, c.catalog_row, c.url, c.price_kind,
       CASE WHEN c.price_kind IN ('kilo', 'unidad') THEN c.price_kind END AS route,
       ch.page_id
FROM run r CROSS JOIN basket_catalog c
LEFT JOIN chosen ch ON ch.price_date = r.price_date AND ch.url = c.url
