-- Every gated reading, repeats kept.
SELECT merge_key, location, recorded_timestamp, available_spaces_int, latitude_double, longitude_double,
       has_valid_coordinates, ingestion_timestamp, pipeline_run_id
FROM gated_readings
