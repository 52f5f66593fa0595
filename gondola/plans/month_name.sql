-- Spanish month name of every reading date.
WITH d AS (SELECT DISTINCT price_date FROM price_readings)
SELECT price_date,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(price_date)] AS month_name
FROM d
