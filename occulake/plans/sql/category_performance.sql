-- Mean of daily mean utilisation per category.
SELECT location_category,
       sum(CAST(round(avg_utilization_pct * 100) AS BIGINT)) / count(*) / 100.0 AS avg_daily_utilization,
       count(*) AS location_days, count(DISTINCT location_key) AS locations
FROM performance_report GROUP BY 1
