-- Every raw reading with the legacy derived columns (no id).
WITH p AS (
  SELECT r.*,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS recorded_at,
    CASE WHEN regexp_matches(available_spaces, '^[+-]?\d+$') THEN TRY_CAST(available_spaces AS INTEGER) END AS spaces,
    CAST(CASE WHEN lower(location) LIKE '%jernbanen%' THEN 400 WHEN lower(location) LIKE '%forum%' THEN 350
              WHEN lower(location) LIKE '%sentrum%' THEN 350 ELSE 250 END AS INTEGER) AS total_capacity
  FROM raw_readings r
), q AS (
  SELECT *, CAST(recorded_at AS DATE) AS recorded_date, CAST(hour(recorded_at) AS INTEGER) AS recorded_hour,
         CASE WHEN spaces IS NOT NULL THEN greatest(0, spaces) END AS available_clamped,
         CASE WHEN spaces IS NOT NULL THEN greatest(0, total_capacity - spaces) END AS current_occupancy
  FROM p
)
SELECT *,
  CAST(current_occupancy AS DOUBLE) * 100 / total_capacity AS utilization_rate,
  CAST(current_occupancy AS BIGINT) * (14000 // total_capacity) AS rate_units,
  CASE WHEN recorded_hour IN (7, 8, 9, 16, 17, 18) THEN 1 ELSE 0 END AS is_peak_hour,
  CASE WHEN lower(location) LIKE '%jernbanen%' THEN 'transport_hub' WHEN lower(location) LIKE '%forum%'
       THEN 'city_center' ELSE 'residential' END AS location_type,
  CASE WHEN CAST(current_occupancy AS DOUBLE) * 100 / total_capacity >= 90 THEN 'Critical'
       WHEN CAST(current_occupancy AS DOUBLE) * 100 / total_capacity >= 75 THEN 'High'
       WHEN CAST(current_occupancy AS DOUBLE) * 100 / total_capacity >= 50 THEN 'Medium'
       WHEN CAST(current_occupancy AS DOUBLE) * 100 / total_capacity >= 25 THEN 'Low'
       ELSE 'Very Low' END AS occupancy_status,
  CASE WHEN recorded_hour BETWEEN 6 AND 9 THEN 'Morning Rush' WHEN recorded_hour BETWEEN 16 AND 19 THEN 'Evening Rush'
       WHEN recorded_hour BETWEEN 10 AND 15 THEN 'Business Hours' ELSE 'Off Hours' END AS time_period,
  dayname(recorded_at) AS day_of_week
FROM q
