-- Hourly windows of free spaces per cleaned location.
SELECT loc, date_trunc('hour', recorded_timestamp) AS window_start,
       date_trunc('hour', recorded_timestamp) + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(available_spaces_int) AS avg_free, min(available_spaces_int) AS min_free, max(available_spaces_int) AS max_free
FROM gated_readings WHERE loc <> '' GROUP BY 1, 2, 3
