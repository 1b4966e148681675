-- Pipeline metric tiles over legacy staging.
WITH t AS (
  SELECT count(*) AS n, count(DISTINCT location) AS locs, CAST(sum(rate_units) AS HUGEINT) AS ru,
         count(utilization_rate) AS rn, max(utilization_rate) AS mx,
         count(*) FILTER (WHERE is_peak_hour = 1) AS peak,
         count(*) FILTER (WHERE occupancy_status = 'Critical') AS crit
  FROM legacy_base
)
SELECT n AS total_records, locs AS locations_monitored,
       CASE WHEN rn > 0 THEN CAST((2 * 10 * 100 * ru + 14000 * rn) // (2 * 14000 * rn) AS DOUBLE) / 10 END
         AS avg_utilization,
       mx AS max_utilization,
       CASE WHEN n > 0 THEN CAST((2 * 10 * 100 * peak + n) // (2 * n) AS DOUBLE) / 10 ELSE 0.0 END
         AS peak_hour_percentage,
       CASE WHEN n > 0 THEN CAST((2 * 10 * 100 * crit + n) // (2 * n) AS DOUBLE) / 10 ELSE 0.0 END
         AS critical_percentage
FROM t
