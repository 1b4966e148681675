-- Utilisation pattern by hour of day.
SELECT recorded_hour AS hour, count(*) AS readings_count,
       CAST(sum(rate_units) AS DOUBLE) * 100 / (14000 * count(utilization_rate)) AS avg_hourly_utilization,
       min(utilization_rate) AS min_hourly_utilization, max(utilization_rate) AS max_hourly_utilization
FROM legacy_base GROUP BY 1
