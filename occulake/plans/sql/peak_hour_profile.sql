-- Peak-hour utilisation by hour over the last day before 2025-12-01.
SELECT recorded_hour AS hour_of_day,
       ((2 * 10 * sum(CAST(round(utilization_percentage * 100) AS BIGINT)) + 100 * count(*))
         // (200 * count(*))) / 10.0 AS avg_utilization,
       ((2 * 10 * max(CAST(round(utilization_percentage * 100) AS BIGINT)) + 100) // 200) / 10.0 AS peak_utilization,
       count(*) AS reading_count
FROM occupancy_facts
WHERE is_peak_hour AND recorded_timestamp >= TIMESTAMP '2025-11-30 00:00:00'
GROUP BY 1
