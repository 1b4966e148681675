-- Daily trend over the latest seven days before 2025-12-01.
SELECT recorded_date AS date_key,
       ((2 * 10 * sum(CAST(round(utilization_percentage * 100) AS BIGINT)) + 100 * count(*))
         // (200 * count(*))) / 10.0 AS daily_avg_utilization,
       ((2 * 10 * max(CAST(round(utilization_percentage * 100) AS BIGINT)) + 100) // 200) / 10.0
         AS daily_peak_utilization,
       count(DISTINCT location_key) AS active_locations, count(*) AS total_readings
FROM occupancy_facts
WHERE recorded_timestamp >= TIMESTAMP '2025-11-24 00:00:00'
GROUP BY 1 ORDER BY 1 DESC LIMIT 7
