-- Wide history of the three tracked keys.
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
)
SELECT price_date,
       max(raw_price) FILTER (WHERE product = 'leche_entera_sachet_campo_azul_1_l_art_0000001') AS leche_entera_sachet_campo_azul_1_l_art_0000001,
       max(raw_price) FILTER (WHERE product = 'pan_lactal_blanco_los_tilos_550_g_art_0000002') AS pan_lactal_blanco_los_tilos_550_g_art_0000002,
       max(raw_price) FILTER (WHERE product = 'yerba_mate_suave_sierra_clara_1_kg_art_0000003') AS yerba_mate_suave_sierra_clara_1_kg_art_0000003
FROM daily GROUP BY price_date
