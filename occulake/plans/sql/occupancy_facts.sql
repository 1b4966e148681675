-- Validated occupancy facts, one per occupancy key.
WITH j AS (
  SELECT DISTINCT
         md5(lower(trim(b.location)) || '_' || strftime(b.recorded_timestamp, '%Y-%m-%d %H:%M:%S')
             || '_' || CAST(b.available_spaces_int AS VARCHAR)) AS occupancy_key,
         l.location_key, b.recorded_timestamp, b.available_spaces_int AS available_spaces,
         l.estimated_capacity AS total_capacity
  FROM bronze_readings b
  JOIN location_entities l ON md5(lower(trim(b.location))) = l.location_key
  WHERE b.available_spaces_int BETWEEN 0 AND l.estimated_capacity
), f AS (
  SELECT *, CAST(recorded_timestamp AS DATE) AS recorded_date,
         CAST(hour(recorded_timestamp) AS INTEGER) AS recorded_hour,
         CAST(isodow(recorded_timestamp) AS INTEGER) AS day_of_week,
         CAST(greatest(0, total_capacity - available_spaces) AS INTEGER) AS occupied_spaces,
         ((2 * 10000 * greatest(0, total_capacity - available_spaces) + total_capacity)
           // (2 * total_capacity)) / 100.0 AS utilization_percentage,
         hour(recorded_timestamp) IN (7, 8, 9, 16, 17, 18, 19) AS is_peak_hour,
         CASE WHEN hour(recorded_timestamp) BETWEEN 6 AND 9 THEN 'morning_rush'
              WHEN hour(recorded_timestamp) BETWEEN 16 AND 19 THEN 'evening_rush'
              WHEN hour(recorded_timestamp) BETWEEN 10 AND 15 THEN 'business_hours'
              ELSE 'off_hours' END AS time_period
  FROM j
)
SELECT occupancy_key, location_key, recorded_timestamp, recorded_date, recorded_hour, day_of_week,
       available_spaces, total_capacity, occupied_spaces, utilization_percentage, is_peak_hour,
       time_period,
       CASE WHEN utilization_percentage >= 100 THEN 'at_capacity'
            WHEN utilization_percentage >= 90 THEN 'near_capacity'
            WHEN utilization_percentage >= 75 THEN 'high_utilization'
            WHEN utilization_percentage >= 50 THEN 'moderate_utilization'
            WHEN utilization_percentage >= 25 THEN 'low_utilization'
            ELSE 'very_low_utilization' END AS utilization_category,
       CASE WHEN is_peak_hour AND utilization_percentage >= 85 THEN 'peak_constraint'
            WHEN is_peak_hour THEN 'peak_available'
            WHEN utilization_percentage >= 60 THEN 'off_peak_efficient'
            ELSE 'off_peak_available' END AS operational_status
FROM f
