-- Latest reading per cleaned location by event time, then landing, then free spaces.
SELECT loc, recorded_timestamp, available_spaces_int, ingestion_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY loc ORDER BY recorded_timestamp DESC, ingestion_timestamp DESC NULLS LAST,
                               available_spaces_int DESC) AS rn
  FROM gated_readings WHERE loc <> ''
) WHERE rn = 1
