-- Legacy daily metrics per exact location text.
WITH d AS (
  SELECT recorded_date, location AS parking_location, count(*) AS total_readings,
         avg(current_occupancy) AS avg_occupancy, max(current_occupancy) AS max_occupancy,
         min(current_occupancy) AS min_occupancy,
         CAST(sum(rate_units) AS HUGEINT) AS ru, count(utilization_rate) AS rn,
         max(utilization_rate) AS max_utilization_rate,
         count(*) FILTER (WHERE is_peak_hour = 1) AS peak_hour_readings,
         CAST(sum(rate_units) FILTER (WHERE is_peak_hour = 1) AS HUGEINT) AS pru,
         count(utilization_rate) FILTER (WHERE is_peak_hour = 1) AS prn,
         count(*) FILTER (WHERE occupancy_status = 'Critical') AS critical_status_count
  FROM legacy_base GROUP BY 1, 2
)
SELECT recorded_date, parking_location, total_readings, avg_occupancy, max_occupancy, min_occupancy,
       CASE WHEN rn > 0 THEN CAST((2 * 100 * 100 * ru + 14000 * rn) // (2 * 14000 * rn) AS DOUBLE) / 100 END
         AS avg_utilization_rate,
       max_utilization_rate, peak_hour_readings,
       CASE WHEN prn > 0 THEN CAST((2 * 100 * 100 * pru + 14000 * prn) // (2 * 14000 * prn) AS DOUBLE) / 100 END
         AS peak_hour_avg_utilization,
       critical_status_count,
       CAST((2 * 100 * 100 * peak_hour_readings + total_readings) // (2 * total_readings) AS DOUBLE) / 100
         AS peak_hour_percentage,
       CAST((2 * 100 * 100 * critical_status_count + total_readings) // (2 * total_readings) AS DOUBLE) / 100
         AS critical_status_percentage
FROM d
