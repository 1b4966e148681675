-- Legacy staging with dense ids in text order of the raw fields, nulls last.
SELECT CAST(row_number() OVER (ORDER BY location NULLS LAST, "timestamp" NULLS LAST,
            ingestion_timestamp NULLS LAST, available_spaces NULLS LAST, latitude NULLS LAST,
            longitude NULLS LAST, data_source NULLS LAST, pipeline_run_id NULLS LAST) AS BIGINT) AS parking_record_id,
       location AS parking_location, recorded_at, recorded_date, recorded_hour, total_capacity,
       available_clamped AS available_spaces, current_occupancy, utilization_rate, is_peak_hour,
       location_type, occupancy_status, time_period, day_of_week
FROM legacy_base
