-- One alert per raw reading and failed rule.
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(latitude, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(latitude AS DOUBLE) END AS lat,
    CASE WHEN regexp_matches(longitude, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN TRY_CAST(longitude AS DOUBLE) END AS lon,
    CASE WHEN regexp_matches(available_spaces, '^[+-]?\d+$') THEN TRY_CAST(available_spaces AS INTEGER) END AS sp,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM raw_readings
)
SELECT alert_type, location, "timestamp", available_spaces, latitude, longitude, ingestion_timestamp
FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN location IS NULL THEN 'missing_location' END,
    CASE WHEN ts IS NULL THEN 'bad_timestamp' END,
    CASE WHEN sp IS NULL THEN 'bad_spaces' END,
    CASE WHEN sp < 0 THEN 'negative_spaces' END,
    CASE WHEN lat IS NULL OR lon IS NULL THEN 'bad_coordinates' END,
    CASE WHEN (lat IS NOT NULL AND NOT lat BETWEEN 50 AND 75) OR (lon IS NOT NULL AND NOT lon BETWEEN 0 AND 30)
         THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS alert_type
  FROM p
)
