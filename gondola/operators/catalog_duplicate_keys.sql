-- Keys held by several catalogue lines.
WITH k AS (SELECT catalog_row, url, lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product FROM basket_catalog)
SELECT product, count(*) AS lines, max(catalog_row) AS winning_row, list_sort(list_distinct(list(url))) AS urls
FROM k GROUP BY product HAVING count(*) >= 2
