-- Messages, errors and bytes per minute of arrival.
WITH p AS (
  SELECT date_trunc('minute', try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f')) AS minute_start,
         CASE WHEN has_valid_timestamp = 1 AND has_valid_spaces = 1 AND location IS NOT NULL THEN 0 ELSE 1 END AS err,
         coalesce(strlen("date"), 0) + coalesce(strlen("time"), 0) + coalesce(strlen(location), 0)
         + coalesce(strlen(latitude), 0) + coalesce(strlen(longitude), 0) + coalesce(strlen(available_spaces), 0)
         + coalesce(strlen("timestamp"), 0) + coalesce(strlen(data_source), 0)
         + coalesce(strlen(ingestion_timestamp), 0) + coalesce(strlen(pipeline_run_id), 0) AS b
  FROM typed_readings WHERE regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
)
SELECT minute_start, count(*) AS messages, sum(err) AS error_messages,
       CAST(sum(err) AS DOUBLE) / count(*) AS error_rate, count(*) / 60.0 AS messages_per_second, sum(b) AS bytes
FROM p GROUP BY 1
