-- Raw readings whose event time lies within 168 hours before 2025-12-01.
SELECT "date", "time", location, latitude, longitude, available_spaces, "timestamp", data_source,
       ingestion_timestamp, pipeline_run_id
FROM typed_readings WHERE recorded_timestamp >= TIMESTAMP '2025-11-24 00:00:00'
