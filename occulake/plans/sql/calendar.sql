-- 731 calendar days from the first reading date.
WITH s AS (SELECT min(CAST(recorded_timestamp AS DATE)) AS first_day FROM typed_readings),
d AS (SELECT CAST(first_day + CAST(i AS INTEGER) AS DATE) AS date_key FROM s, range(731) t(i))
SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
       CAST(isodow(date_key) AS INTEGER) AS day_of_week, CAST(weekofyear(date_key) AS INTEGER) AS week_of_year,
       quarter(date_key) AS quarter,
       strftime(date_key, '%Y-%m-%d') AS date_iso, strftime(date_key, '%d/%m/%Y') AS date_eu,
       strftime(date_key, '%m/%d/%Y') AS date_us, dayname(date_key) AS day_name,
       CASE WHEN isodow(date_key) <= 5 THEN 'Weekday' ELSE 'Weekend' END AS day_type,
       isodow(date_key) = 1 AS is_monday, isodow(date_key) = 7 AS is_sunday, monthname(date_key) AS month_name,
       CASE WHEN month(date_key) IN (12, 1, 2) THEN 'Winter' WHEN month(date_key) IN (3, 4, 5) THEN 'Spring'
            WHEN month(date_key) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS season,
       'Q' || quarter(date_key) AS quarter_name,
       CASE WHEN quarter(date_key) IN (1, 4) THEN 'End Quarter' ELSE 'Mid Quarter' END AS quarter_type,
       (month(date_key) = 12 AND day(date_key) >= 24) OR (month(date_key) = 1 AND day(date_key) <= 2)
         AS is_holiday_season,
       isodow(date_key) >= 6 AS is_weekend,
       CASE WHEN month(date_key) >= 7 THEN year(date_key) ELSE year(date_key) - 1 END AS fiscal_year,
       CASE WHEN month(date_key) >= 7 THEN month(date_key) - 6 ELSE month(date_key) + 6 END AS fiscal_month
FROM d
