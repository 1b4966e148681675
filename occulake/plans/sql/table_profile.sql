-- Column count, row count, has-data flag and score per input table, plus the total row.
WITH p AS (
  SELECT 'raw_readings' AS table_name, 10 AS columns, count(*) AS row_count FROM raw_readings
  UNION ALL SELECT 'delta_batches' AS table_name, 15 AS columns, count(*) AS row_count FROM delta_batches
  UNION ALL SELECT 'availability_snapshots' AS table_name, 8 AS columns, count(*) AS row_count FROM availability_snapshots
  UNION ALL SELECT 'landed_feed' AS table_name, 6 AS columns, count(*) AS row_count FROM landed_feed
  UNION ALL SELECT 'ingest_log' AS table_name, 5 AS columns, count(*) AS row_count FROM ingest_log
  UNION ALL SELECT 'run_events' AS table_name, 1 AS columns, count(*) AS row_count FROM run_events
  UNION ALL SELECT 'stored_files' AS table_name, 6 AS columns, count(*) AS row_count FROM stored_files
  UNION ALL SELECT 'retention_policies' AS table_name, 6 AS columns, count(*) AS row_count FROM retention_policies
  UNION ALL SELECT 'cleanup_audit' AS table_name, 7 AS columns, count(*) AS row_count FROM cleanup_audit
), s AS (SELECT *, row_count > 0 AS has_data, CASE WHEN row_count > 0 THEN 100.0 ELSE 0.0 END AS score FROM p)
SELECT table_name, CAST(columns AS INTEGER) AS columns, row_count, has_data, score FROM s
UNION ALL
SELECT '*', CAST(sum(columns) AS INTEGER), sum(row_count), bool_or(has_data), avg(score) FROM s
