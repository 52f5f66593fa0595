-- ISO week facts of every reading date.
WITH d AS (SELECT DISTINCT price_date FROM price_readings)
SELECT price_date, CAST(weekofyear(price_date) AS INTEGER) AS iso_week, CAST(weekofyear(price_date - 7) AS INTEGER) AS previous_week,
       price_date - CAST(isodow(price_date) - 1 AS INTEGER) AS week_monday, price_date - CAST(isodow(price_date) + 6 AS INTEGER) AS last_monday,
       price_date - CAST(isodow(price_date) AS INTEGER) AS last_sunday, isodow(price_date) = 1 AS is_monday
FROM d
