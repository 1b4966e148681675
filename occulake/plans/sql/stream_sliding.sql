-- One-hour windows starting every 15 minutes, per cleaned location.
WITH w AS (
  SELECT loc, available_spaces_int,
         time_bucket(INTERVAL 15 MINUTE, recorded_timestamp) - to_minutes(CAST(15 * k AS BIGINT)) AS window_start
  FROM gated_readings, range(4) t(k) WHERE loc <> ''
)
SELECT loc, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(available_spaces_int) AS avg_free
FROM w GROUP BY 1, 2, 3
