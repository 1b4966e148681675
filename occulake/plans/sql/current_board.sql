-- Current rows of the live board.
SELECT location_key, utilization_percentage, available_spaces, capacity_status, minutes_since_update
FROM dashboard_metrics WHERE data_freshness = 'current'
ORDER BY utilization_percentage DESC NULLS LAST, location_key
