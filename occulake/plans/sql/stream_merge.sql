-- The bronze table built by micro-batch merges equals the batch bronze table.
SELECT merge_key, location, recorded_timestamp, available_spaces_int, ingestion_timestamp, pipeline_run_id
FROM bronze_readings
