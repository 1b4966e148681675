-- Completeness of every column of every input table, and the mean per table.
WITH a_raw_readings AS (SELECT count(*) AS n, count("date") AS c0, count("time") AS c1, count("location") AS c2, count("latitude") AS c3, count("longitude") AS c4, count("available_spaces") AS c5, count("timestamp") AS c6, count("data_source") AS c7, count("ingestion_timestamp") AS c8, count("pipeline_run_id") AS c9 FROM raw_readings),
a_delta_batches AS (SELECT count(*) AS n, count("merge_key") AS c0, count("date") AS c1, count("time") AS c2, count("location") AS c3, count("latitude") AS c4, count("longitude") AS c5, count("available_spaces") AS c6, count("timestamp") AS c7, count("data_source") AS c8, count("ingestion_timestamp") AS c9, count("pipeline_run_id") AS c10, count("total_spaces") AS c11, count("current_occupancy") AS c12, count("utilization_rate") AS c13, count("partition_date") AS c14 FROM delta_batches),
a_availability_snapshots AS (SELECT count(*) AS n, count("parking_house_name") AS c0, count("location") AS c1, count("available_spaces") AS c2, count("total_spaces") AS c3, count("last_updated") AS c4, count("data_source") AS c5, count("ingestion_timestamp") AS c6, count("pipeline_run_id") AS c7 FROM availability_snapshots),
a_landed_feed AS (SELECT count(*) AS n, count("dato") AS c0, count("klokkeslett") AS c1, count("sted") AS c2, count("latitude") AS c3, count("longitude") AS c4, count("antall_ledige_plasser") AS c5 FROM landed_feed),
a_ingest_log AS (SELECT count(*) AS n, count("timestamp") AS c0, count("bucket") AS c1, count("key") AS c2, count("file_info") AS c3, count("result") AS c4 FROM ingest_log),
a_run_events AS (SELECT count(*) AS n, count("line") AS c0 FROM run_events),
a_stored_files AS (SELECT count(*) AS n, count("file_path") AS c0, count("file_size") AS c1, count("created_at") AS c2, count("status") AS c3, count("pipeline_name") AS c4, count("success") AS c5 FROM stored_files),
a_retention_policies AS (SELECT count(*) AS n, count("data_type") AS c0, count("retention_days") AS c1, count("enabled") AS c2, count("description") AS c3, count("created_at") AS c4, count("updated_at") AS c5 FROM retention_policies),
a_cleanup_audit AS (SELECT count(*) AS n, count("id") AS c0, count("data_type") AS c1, count("cleanup_type") AS c2, count("records_deleted") AS c3, count("space_freed_bytes") AS c4, count("executed_at") AS c5, count("executed_by") AS c6 FROM cleanup_audit),
c AS (
  SELECT * FROM (
    SELECT 'raw_readings' AS table_name, 'date' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'time' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'location' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'latitude' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'longitude' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'available_spaces' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'timestamp' AS column_name, n - c6 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c6 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'data_source' AS column_name, n - c7 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c7 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'ingestion_timestamp' AS column_name, n - c8 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c8 AS DOUBLE) / n END AS completeness FROM a_raw_readings
    UNION ALL SELECT 'raw_readings' AS table_name, 'pipeline_run_id' AS column_name, n - c9 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c9 AS DOUBLE) / n END AS completeness FROM a_raw_readings)
  UNION ALL SELECT * FROM (
    SELECT 'delta_batches' AS table_name, 'merge_key' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'date' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'time' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'location' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'latitude' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'longitude' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'available_spaces' AS column_name, n - c6 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c6 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'timestamp' AS column_name, n - c7 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c7 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'data_source' AS column_name, n - c8 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c8 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'ingestion_timestamp' AS column_name, n - c9 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c9 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'pipeline_run_id' AS column_name, n - c10 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c10 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'total_spaces' AS column_name, n - c11 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c11 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'current_occupancy' AS column_name, n - c12 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c12 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'utilization_rate' AS column_name, n - c13 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c13 AS DOUBLE) / n END AS completeness FROM a_delta_batches
    UNION ALL SELECT 'delta_batches' AS table_name, 'partition_date' AS column_name, n - c14 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c14 AS DOUBLE) / n END AS completeness FROM a_delta_batches)
  UNION ALL SELECT * FROM (
    SELECT 'availability_snapshots' AS table_name, 'parking_house_name' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'location' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'available_spaces' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'total_spaces' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'last_updated' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'data_source' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'ingestion_timestamp' AS column_name, n - c6 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c6 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots
    UNION ALL SELECT 'availability_snapshots' AS table_name, 'pipeline_run_id' AS column_name, n - c7 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c7 AS DOUBLE) / n END AS completeness FROM a_availability_snapshots)
  UNION ALL SELECT * FROM (
    SELECT 'landed_feed' AS table_name, 'dato' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_landed_feed
    UNION ALL SELECT 'landed_feed' AS table_name, 'klokkeslett' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_landed_feed
    UNION ALL SELECT 'landed_feed' AS table_name, 'sted' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_landed_feed
    UNION ALL SELECT 'landed_feed' AS table_name, 'latitude' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_landed_feed
    UNION ALL SELECT 'landed_feed' AS table_name, 'longitude' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_landed_feed
    UNION ALL SELECT 'landed_feed' AS table_name, 'antall_ledige_plasser' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_landed_feed)
  UNION ALL SELECT * FROM (
    SELECT 'ingest_log' AS table_name, 'timestamp' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_ingest_log
    UNION ALL SELECT 'ingest_log' AS table_name, 'bucket' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_ingest_log
    UNION ALL SELECT 'ingest_log' AS table_name, 'key' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_ingest_log
    UNION ALL SELECT 'ingest_log' AS table_name, 'file_info' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_ingest_log
    UNION ALL SELECT 'ingest_log' AS table_name, 'result' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_ingest_log)
  UNION ALL SELECT * FROM (
    SELECT 'run_events' AS table_name, 'line' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_run_events)
  UNION ALL SELECT * FROM (
    SELECT 'stored_files' AS table_name, 'file_path' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_stored_files
    UNION ALL SELECT 'stored_files' AS table_name, 'file_size' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_stored_files
    UNION ALL SELECT 'stored_files' AS table_name, 'created_at' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_stored_files
    UNION ALL SELECT 'stored_files' AS table_name, 'status' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_stored_files
    UNION ALL SELECT 'stored_files' AS table_name, 'pipeline_name' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_stored_files
    UNION ALL SELECT 'stored_files' AS table_name, 'success' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_stored_files)
  UNION ALL SELECT * FROM (
    SELECT 'retention_policies' AS table_name, 'data_type' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_retention_policies
    UNION ALL SELECT 'retention_policies' AS table_name, 'retention_days' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_retention_policies
    UNION ALL SELECT 'retention_policies' AS table_name, 'enabled' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_retention_policies
    UNION ALL SELECT 'retention_policies' AS table_name, 'description' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_retention_policies
    UNION ALL SELECT 'retention_policies' AS table_name, 'created_at' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_retention_policies
    UNION ALL SELECT 'retention_policies' AS table_name, 'updated_at' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_retention_policies)
  UNION ALL SELECT * FROM (
    SELECT 'cleanup_audit' AS table_name, 'id' AS column_name, n - c0 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c0 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'data_type' AS column_name, n - c1 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c1 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'cleanup_type' AS column_name, n - c2 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c2 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'records_deleted' AS column_name, n - c3 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c3 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'space_freed_bytes' AS column_name, n - c4 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c4 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'executed_at' AS column_name, n - c5 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c5 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit
    UNION ALL SELECT 'cleanup_audit' AS table_name, 'executed_by' AS column_name, n - c6 AS null_count, n AS "rows", CASE WHEN n = 0 THEN 1.0 ELSE 1.0 - CAST(n - c6 AS DOUBLE) / n END AS completeness FROM a_cleanup_audit)
)
SELECT table_name, column_name, null_count, "rows", completeness, completeness >= 0.95 AS passed FROM c
UNION ALL
SELECT table_name, '*', sum(null_count), max("rows"), avg(completeness), avg(completeness) >= 0.95 FROM c GROUP BY 1
