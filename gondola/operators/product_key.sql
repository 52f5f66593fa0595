-- Key of each catalogue line.
SELECT catalog_row, product_name, lower(replace(replace(product_name, 'Â¢', '¢'), ' ', '_')) AS product FROM basket_catalog
