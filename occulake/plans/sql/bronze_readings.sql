-- Gated bronze rows, one per merge key: latest landing wins, then the other fields.
SELECT merge_key, location, latitude, longitude, available_spaces, "timestamp",
       recorded_timestamp, recorded_date, available_spaces_int, latitude_double,
       longitude_double, has_valid_timestamp, has_valid_spaces, has_valid_coordinates,
       ingestion_timestamp, pipeline_run_id
FROM (
  SELECT *, row_number() OVER (
           PARTITION BY merge_key
           ORDER BY ingestion_timestamp DESC NULLS LAST, available_spaces_int DESC NULLS LAST,
                    "timestamp" DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
                    pipeline_run_id DESC NULLS LAST, data_source DESC NULLS LAST,
                    "date" DESC NULLS LAST, "time" DESC NULLS LAST,
                    available_spaces DESC NULLS LAST) AS rn
  FROM typed_readings
  WHERE has_valid_timestamp = 1 AND has_valid_spaces = 1 AND location IS NOT NULL
) WHERE rn = 1
