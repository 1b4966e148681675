-- Every raw reading with typed twins, validity flags and merge key.
SELECT r.*,
       recorded_timestamp,
       CAST(recorded_timestamp AS DATE) AS recorded_date,
       available_spaces_int, latitude_double, longitude_double,
       CASE WHEN recorded_timestamp IS NOT NULL THEN 1 ELSE 0 END AS has_valid_timestamp,
       CASE WHEN available_spaces_int IS NOT NULL THEN 1 ELSE 0 END AS has_valid_spaces,
       CASE WHEN latitude_double IS NOT NULL AND longitude_double IS NOT NULL THEN 1 ELSE 0 END
           AS has_valid_coordinates,
       r.location || '_' || strftime(recorded_timestamp, '%Y%m%d_%H%M') AS merge_key
FROM (
  SELECT *,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS recorded_timestamp,
    CASE WHEN regexp_matches(available_spaces, '^[+-]?\d+$')
         THEN TRY_CAST(available_spaces AS INTEGER) END AS available_spaces_int,
    CASE WHEN regexp_matches(latitude, '^[+-]?(\d+\.?\d*|\.\d+)$')
         THEN TRY_CAST(latitude AS DOUBLE) END AS latitude_double,
    CASE WHEN regexp_matches(longitude, '^[+-]?(\d+\.?\d*|\.\d+)$')
         THEN TRY_CAST(longitude AS DOUBLE) END AS longitude_double
  FROM raw_readings
) r
