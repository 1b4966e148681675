-- Uniqueness per input table on its first id- or key-like column.
SELECT table_name, key_column, distinct_values, "rows", score,
       coalesce(status, CASE WHEN score >= 0.99 THEN 'pass' ELSE 'fail' END) AS status
FROM (
  SELECT 'raw_readings' AS table_name, 'pipeline_run_id' AS key_column, count(DISTINCT "pipeline_run_id") AS distinct_values, count(*) AS "rows", CASE WHEN count(*) = 0 THEN 1.0 ELSE ((2 * 1000 * count(DISTINCT "pipeline_run_id") + count(*)) // (2 * count(*))) / 1000.0 END AS score, CAST(NULL AS VARCHAR) AS status FROM raw_readings
  UNION ALL SELECT 'delta_batches' AS table_name, 'merge_key' AS key_column, count(DISTINCT "merge_key") AS distinct_values, count(*) AS "rows", CASE WHEN count(*) = 0 THEN 1.0 ELSE ((2 * 1000 * count(DISTINCT "merge_key") + count(*)) // (2 * count(*))) / 1000.0 END AS score, CAST(NULL AS VARCHAR) AS status FROM delta_batches
  UNION ALL SELECT 'availability_snapshots' AS table_name, 'pipeline_run_id' AS key_column, count(DISTINCT "pipeline_run_id") AS distinct_values, count(*) AS "rows", CASE WHEN count(*) = 0 THEN 1.0 ELSE ((2 * 1000 * count(DISTINCT "pipeline_run_id") + count(*)) // (2 * count(*))) / 1000.0 END AS score, CAST(NULL AS VARCHAR) AS status FROM availability_snapshots
  UNION ALL SELECT 'landed_feed' AS table_name, CAST(NULL AS VARCHAR) AS key_column, CAST(NULL AS BIGINT) AS distinct_values, count(*) AS "rows", 0.5 AS score, 'unknown' AS status FROM landed_feed
  UNION ALL SELECT 'ingest_log' AS table_name, 'key' AS key_column, count(DISTINCT "key") AS distinct_values, count(*) AS "rows", CASE WHEN count(*) = 0 THEN 1.0 ELSE ((2 * 1000 * count(DISTINCT "key") + count(*)) // (2 * count(*))) / 1000.0 END AS score, CAST(NULL AS VARCHAR) AS status FROM ingest_log
  UNION ALL SELECT 'run_events' AS table_name, CAST(NULL AS VARCHAR) AS key_column, CAST(NULL AS BIGINT) AS distinct_values, count(*) AS "rows", 0.5 AS score, 'unknown' AS status FROM run_events
  UNION ALL SELECT 'stored_files' AS table_name, CAST(NULL AS VARCHAR) AS key_column, CAST(NULL AS BIGINT) AS distinct_values, count(*) AS "rows", 0.5 AS score, 'unknown' AS status FROM stored_files
  UNION ALL SELECT 'retention_policies' AS table_name, CAST(NULL AS VARCHAR) AS key_column, CAST(NULL AS BIGINT) AS distinct_values, count(*) AS "rows", 0.5 AS score, 'unknown' AS status FROM retention_policies
  UNION ALL SELECT 'cleanup_audit' AS table_name, 'id' AS key_column, count(DISTINCT "id") AS distinct_values, count(*) AS "rows", CASE WHEN count(*) = 0 THEN 1.0 ELSE ((2 * 1000 * count(DISTINCT "id") + count(*)) // (2 * count(*))) / 1000.0 END AS score, CAST(NULL AS VARCHAR) AS status FROM cleanup_audit
)
