-- Hour buckets of the last 24 hours before 2025-12-01.
SELECT date_trunc('hour', recorded_timestamp) AS hour_start, count(*) AS readings,
       avg(available_spaces_int) AS avg_free, stddev_samp(available_spaces_int) AS std_free
FROM bronze_readings
WHERE recorded_timestamp >= TIMESTAMP '2025-11-30 00:00:00' AND recorded_timestamp < TIMESTAMP '2025-12-01 00:00:00'
GROUP BY 1
