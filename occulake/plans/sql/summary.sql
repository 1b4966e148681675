-- One-row summary of all readings.
WITH t AS (
  SELECT count(*) AS n, count(DISTINCT location) AS locs, CAST(sum(rate_units) AS HUGEINT) AS ru,
         count(utilization_rate) AS rn, max(utilization_rate) AS mx, min(utilization_rate) AS mn,
         count(*) FILTER (WHERE is_peak_hour = 1) AS peak,
         count(*) FILTER (WHERE occupancy_status = 'Critical') AS crit
  FROM legacy_base
)
SELECT n AS total_readings, locs AS unique_locations,
       CAST(ru AS DOUBLE) * 100 / (14000 * rn) AS overall_avg_utilization,
       CASE WHEN rn > 0 THEN CAST((2 * 10 * 100 * ru + 14000 * rn) // (2 * 14000 * rn) AS DOUBLE) / 10 END
         AS avg_utilization_r1,
       mx AS peak_utilization_rate, mn AS lowest_utilization_rate,
       CASE WHEN n > 0 THEN CAST(peak AS DOUBLE) * 100 / n ELSE 0.0 END AS peak_hour_percentage,
       CASE WHEN n > 0 THEN CAST(crit AS DOUBLE) * 100 / n ELSE 0.0 END AS critical_percentage
FROM t
