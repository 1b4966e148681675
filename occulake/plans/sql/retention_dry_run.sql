-- Dry-run retention summary as of 2025-12-01.
SELECT 'pipeline_operations' AS data_type, count(*) AS files_scanned,
       count(*) FILTER (WHERE should_delete) AS files_deleted,
       CAST(coalesce(sum(file_size) FILTER (WHERE should_delete), 0) AS BIGINT) AS space_freed_bytes,
       true AS dry_run
FROM retention_report
