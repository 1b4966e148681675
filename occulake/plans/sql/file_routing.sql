-- Pipeline route and reader format of each landed object.
WITH p AS (
  SELECT "timestamp", bucket, "key", lower("key") AS k,
         list_extract(string_split("key", '/'), -1) AS name
  FROM ingest_log
), e AS (
  SELECT *, CASE WHEN contains(name, '.') THEN lower(list_extract(string_split(name, '.'), -1)) END AS ext FROM p
), f AS (
  SELECT *, CASE ext WHEN 'csv' THEN 'csv' WHEN 'json' THEN 'json' WHEN 'parquet' THEN 'parquet'
                     WHEN 'parq' THEN 'parquet' WHEN 'avro' THEN 'avro' WHEN 'xlsx' THEN 'excel'
                     WHEN 'xls' THEN 'excel' END AS format
  FROM e
)
SELECT "timestamp", bucket, "key",
       CASE WHEN contains(k, 'parking') OR contains(k, 'occupancy') THEN 'parking_data'
            WHEN contains(k, 'weather') OR contains(k, 'temperature') OR contains(k, 'precipitation') THEN 'weather_data'
            WHEN contains(k, 'traffic') OR contains(k, 'congestion') OR contains(k, 'flow') THEN 'traffic_data' END
         AS route,
       format, format IS NOT NULL AND format <> 'excel' AS supported
FROM f
