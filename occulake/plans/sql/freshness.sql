-- Freshness score per input table from hours since its newest record time (as of 2025-12-01).
WITH n AS (
  SELECT 'raw_readings' AS table_name, max(CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
    THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS newest_at FROM raw_readings
  UNION ALL SELECT 'delta_batches', max(CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
    THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END) FROM delta_batches
  UNION ALL SELECT 'availability_snapshots', max(timezone('UTC', ingestion_timestamp)) FROM availability_snapshots
  UNION ALL SELECT 'landed_feed', max(CASE WHEN regexp_matches(dato, '^\d{2}\.\d{2}\.\d{4}$')
    AND regexp_matches(klokkeslett, '^\d{2}:\d{2}$') THEN try_strptime(dato || ' ' || klokkeslett, '%d.%m.%Y %H:%M') END)
    FROM landed_feed
  UNION ALL SELECT 'ingest_log', max(make_timestamp(CAST(trunc("timestamp" * 1000000) AS BIGINT))) FROM ingest_log
  UNION ALL SELECT 'run_events', max(ts) FROM run_events_parsed
  UNION ALL SELECT 'stored_files', max(CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
    THEN coalesce(try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S.%f'),
                  try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S')) END) FROM stored_files
  UNION ALL SELECT 'retention_policies', max(timezone('UTC', updated_at)) FROM retention_policies
  UNION ALL SELECT 'cleanup_audit', max(timezone('UTC', executed_at)) FROM cleanup_audit
), h AS (
  SELECT *, epoch_us(TIMESTAMP '2025-12-01 00:00:00' - newest_at) / 3600000000.0 AS h FROM n
)
SELECT table_name, newest_at, CAST(round(CAST(h AS DECIMAL(38, 15)), 1) AS DOUBLE) AS hours_old,
       CASE WHEN newest_at IS NULL THEN 0.5 ELSE CAST(round(CAST(
         CASE WHEN h <= 1 THEN 1.0 WHEN h <= 24 THEN 1 - 0.3 * h / 24 WHEN h <= 168 THEN 0.7 - 0.4 * (h - 24) / 144
              ELSE 0.3 - least((h - 168) / 168, 0.3) END AS DECIMAL(38, 15)), 3) AS DOUBLE) END AS score,
       CASE WHEN newest_at IS NULL THEN 'unknown' WHEN h <= 24 THEN 'pass' ELSE 'fail' END AS status
FROM h
