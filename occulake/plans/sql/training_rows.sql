-- Feature rows usable for training in November 2025.
SELECT location_key, recorded_date, recorded_hour, avg_u, rolling_7, target_next_hour
FROM hourly_features
WHERE recorded_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30'
  AND target_next_hour IS NOT NULL AND avg_u IS NOT NULL AND rolling_7 IS NOT NULL
