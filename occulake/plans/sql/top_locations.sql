-- Ten locations with the highest mean utilisation.
WITH p AS (
  SELECT location_key, sum(CAST(round(utilization_percentage * 100) AS BIGINT)) AS u, count(*) AS readings
  FROM occupancy_facts GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY u / readings DESC, location_key) AS INTEGER) AS rank,
       location_key, ((2 * u + readings) // (2 * readings)) / 100.0 AS avg_utilization, readings
FROM p ORDER BY u / readings DESC, location_key LIMIT 10
