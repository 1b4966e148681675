-- Per policy: settings, last cleanup and totals from the audit log.
SELECT p.data_type, p.retention_days, p.enabled, max(a.executed_at) AS last_cleanup,
       CAST(coalesce(sum(a.records_deleted), 0) AS BIGINT) AS total_cleaned,
       CAST(coalesce(sum(a.space_freed_bytes), 0) AS BIGINT) AS space_saved
FROM retention_policies p LEFT JOIN cleanup_audit a USING (data_type)
GROUP BY 1, 2, 3
