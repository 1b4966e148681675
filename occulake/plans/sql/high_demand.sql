-- Location-days above 80 % mean utilisation.
SELECT recorded_date, location_key, avg_utilization_pct, total_readings, utilization_status
FROM performance_report WHERE avg_utilization_pct > 80
