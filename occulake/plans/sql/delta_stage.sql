-- Staged delta rows into an empty target (no watermark yet): every row.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
         THEN try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') END AS recorded_timestamp,
    CAST(CASE WHEN lower(location) LIKE '%jernbanen%' THEN 400 WHEN lower(location) LIKE '%forum%' THEN 350
              WHEN lower(location) LIKE '%sentrum%' THEN 350 WHEN lower(location) LIKE '%brogaten%' THEN 300
              WHEN lower(location) LIKE '%våland%' THEN 250 WHEN lower(location) LIKE '%havneringen%' THEN 200
              ELSE 200 END AS INTEGER) AS cap
  FROM delta_batches
)
SELECT merge_key, location, available_spaces, recorded_timestamp, pipeline_run_id, partition_date,
       CASE WHEN recorded_timestamp IS NULL OR location IS NULL OR location = '' OR available_spaces < 0
                 OR NOT coalesce(latitude BETWEEN 50 AND 70, true) OR NOT coalesce(longitude BETWEEN 0 AND 20, true)
            THEN 0 ELSE 1 END AS data_quality_score,
       cap AS estimated_total_capacity,
       greatest(0, cap - available_spaces) AS estimated_occupancy,
       ((2 * 10000 * greatest(0, cap - available_spaces) + cap) // (2 * cap)) / 100.0 AS estimated_utilization_rate,
       CAST(hour(recorded_timestamp) AS INTEGER) AS recorded_hour,
       CASE WHEN hour(recorded_timestamp) IN (7, 8, 9, 16, 17, 18) THEN 'Peak Hours'
            WHEN hour(recorded_timestamp) BETWEEN 10 AND 15 THEN 'Business Hours' ELSE 'Off Hours' END AS time_period,
       CASE WHEN lower(location) LIKE '%jernbanen%' THEN 'Transport Hub'
            WHEN lower(location) LIKE '%forum%' OR lower(location) LIKE '%sentrum%' THEN 'City Center'
            WHEN lower(location) LIKE '%havneringen%' THEN 'Waterfront' ELSE 'Residential' END AS location_type
FROM p
