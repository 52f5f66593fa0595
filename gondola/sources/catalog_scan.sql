-- The catalogue as stored.
SELECT catalog_row, product_name, quantity_text, url, price_kind, portion FROM basket_catalog
