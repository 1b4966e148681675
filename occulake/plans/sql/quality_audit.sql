-- One audit row over every raw reading (before gate and dedup), as of 2025-12-01.
WITH a AS (
  SELECT count(*) AS total_records_received,
         count(DISTINCT merge_key) AS unique_records,
         count(DISTINCT location) AS unique_locations,
         sum(has_valid_timestamp) AS valid_timestamp_records,
         sum(has_valid_spaces) AS valid_spaces_records,
         sum(has_valid_coordinates) AS valid_coordinates_records,
         avg(available_spaces_int) AS avg_spaces, stddev_samp(available_spaces_int) AS std_spaces,
         min(available_spaces_int) AS min_spaces, max(available_spaces_int) AS max_spaces,
         count(*) FILTER (WHERE latitude_double < 50 OR latitude_double > 75) AS invalid_latitude_count,
         count(*) FILTER (WHERE longitude_double < 0 OR longitude_double > 30) AS invalid_longitude_count,
         count(*) FILTER (WHERE recorded_timestamp < TIMESTAMP '2025-12-01 00:00:00' - INTERVAL 30 DAY)
           AS old_timestamp_count,
         count(*) FILTER (WHERE recorded_timestamp > TIMESTAMP '2025-12-01 00:00:00' + INTERVAL 1 HOUR)
           AS future_timestamp_count
  FROM typed_readings
), s AS (
  SELECT *,
    ((2 * 100 * 100 * valid_timestamp_records + total_records_received) // (2 * total_records_received)) / 100.0
      AS timestamp_completeness_pct,
    ((2 * 100 * 100 * valid_spaces_records + total_records_received) // (2 * total_records_received)) / 100.0
      AS spaces_completeness_pct,
    ((2 * 100 * 100 * valid_coordinates_records + total_records_received) // (2 * total_records_received)) / 100.0
      AS coordinates_completeness_pct,
    ((2 * 100 * (40 * valid_timestamp_records + 40 * valid_spaces_records + 20 * valid_coordinates_records)
      + total_records_received) // (2 * total_records_received)) / 100.0 AS overall_quality_score
  FROM a
)
SELECT total_records_received, unique_records, unique_locations, valid_timestamp_records,
       valid_spaces_records, valid_coordinates_records, timestamp_completeness_pct,
       spaces_completeness_pct, coordinates_completeness_pct, overall_quality_score, avg_spaces,
       std_spaces, min_spaces, max_spaces, invalid_latitude_count, invalid_longitude_count,
       old_timestamp_count, future_timestamp_count,
       CASE WHEN overall_quality_score >= 95 THEN 'Excellent' WHEN overall_quality_score >= 85 THEN 'Good'
            WHEN overall_quality_score >= 75 THEN 'Fair' ELSE 'Poor' END AS quality_rating,
       CASE WHEN invalid_latitude_count > 0 OR invalid_longitude_count > 0 THEN 'Geographic Anomalies'
            WHEN old_timestamp_count > 0 OR future_timestamp_count > 0 THEN 'Temporal Anomalies'
            ELSE 'Normal' END AS anomaly_status
FROM s
