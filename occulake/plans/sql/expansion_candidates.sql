-- Locations whose report recommends capacity expansion.
SELECT location_key, count(*) AS days, min(recorded_date) AS first_day, max(recorded_date) AS last_day
FROM performance_report WHERE operational_recommendation LIKE '%Consider Capacity Expansion%'
GROUP BY 1
