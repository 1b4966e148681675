-- Bronze as it stood after the landings up to 2025-11-01 00:00.
SELECT merge_key, location, recorded_timestamp, available_spaces_int, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY merge_key
           ORDER BY ingestion_timestamp DESC NULLS LAST, available_spaces_int DESC NULLS LAST,
                    "timestamp" DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                    pipeline_run_id DESC NULLS LAST, data_source DESC NULLS LAST,
                    "date" DESC NULLS LAST, "time" DESC NULLS LAST, available_spaces DESC NULLS LAST) AS rn
  FROM typed_readings
  WHERE has_valid_timestamp = 1 AND has_valid_spaces = 1 AND location IS NOT NULL
    AND regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
    AND try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f') <= TIMESTAMP '2025-11-01 00:00:00'
) WHERE rn = 1
