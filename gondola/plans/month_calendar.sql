-- Month facts of every reading date.
WITH d AS (SELECT DISTINCT price_date FROM price_readings)
SELECT price_date, strftime(price_date, '%Y-%m-%d') AS date_text, CAST(day(price_date) AS INTEGER) AS day_of_month,
       CAST(date_trunc('month', price_date) AS DATE) AS month_start, last_day(price_date) AS month_end,
       CAST(date_trunc('month', price_date) + INTERVAL 1 MONTH AS DATE) AS next_month_start,
       day(price_date) = 1 AS is_first_day, price_date = last_day(price_date) AS is_last_day
FROM d
