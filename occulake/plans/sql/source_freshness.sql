-- Age of the latest load of the landed readings against warn and error thresholds.
WITH l AS (
  SELECT 'raw_readings' AS table_name, max(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f')) AS last_loaded_at
  FROM raw_readings WHERE regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
  UNION ALL
  SELECT 'delta_batches', max(try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f'))
  FROM delta_batches WHERE regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
), a AS (SELECT *, epoch_us(TIMESTAMP '2025-12-01 00:00:00' - last_loaded_at) / 60000000.0 AS age_minutes FROM l)
SELECT table_name, last_loaded_at, age_minutes,
       CASE WHEN age_minutes > 120 THEN 'error' WHEN age_minutes > 60 THEN 'warn' ELSE 'pass' END AS status,
       CASE WHEN age_minutes >= 0 AND age_minutes < 5 THEN 'very recent' WHEN age_minutes > 60 THEN 'stale'
            ELSE 'normal' END AS ingest_note
FROM a
