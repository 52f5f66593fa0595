WITH cur AS (SELECT lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product, * FROM basket_catalog),
rev AS (SELECT lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product, * FROM catalog_revision),
c AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY product ORDER BY catalog_row DESC) = 1),
r AS (SELECT * FROM rev QUALIFY row_number() OVER (PARTITION BY product ORDER BY line_id DESC) = 1),
holders AS (SELECT url, product FROM cur UNION SELECT url, product FROM rev),
acted AS (
    SELECT coalesce(c.product, r.product) AS product, c.url AS old_url, r.url AS new_url, c.price_kind, c.portion, r.category,
           CASE WHEN r.product IS NULL THEN 'removed'
                WHEN c.product IS NOT NULL AND c.url IS NOT DISTINCT FROM r.url THEN 'kept'
                WHEN coalesce(r.url, '') = '' OR EXISTS (SELECT 1 FROM holders h WHERE h.url = r.url AND h.product <> r.product) THEN 'held'
                WHEN c.product IS NULL THEN 'added' ELSE 'moved' END AS action
    FROM c FULL JOIN r ON c.product = r.product
)
SELECT product, action, CASE WHEN action IN ('kept', 'added', 'moved') THEN new_url ELSE old_url END AS url, price_kind, portion, category FROM acted
