-- Policy table after setting pipeline_operations to 45 days, enabled, as of 2025-12-01.
SELECT data_type,
       CAST(CASE WHEN data_type = 'pipeline_operations' THEN 45 ELSE retention_days END AS INTEGER) AS retention_days,
       CASE WHEN data_type = 'pipeline_operations' THEN true ELSE enabled END AS enabled,
       description, created_at,
       CASE WHEN data_type = 'pipeline_operations' THEN TIMESTAMPTZ '2025-12-01 00:00:00+00' ELSE updated_at END
         AS updated_at,
       (SELECT count(*) > 0 FROM retention_policies WHERE data_type = 'pipeline_operations') AS found
FROM retention_policies
