-- Retention decision per stored operation file as of 2025-12-01.
WITH pol AS (
  SELECT max(CASE WHEN data_type = 'pipeline_operations' THEN retention_days END) AS r,
         max(CASE WHEN data_type = 'failed_operations' THEN retention_days END) AS f
  FROM retention_policies
), a AS (
  SELECT f.*, CASE WHEN created_at IS NULL THEN NULL
                   WHEN c IS NULL THEN 999
                   ELSE CAST(floor(epoch_us(TIMESTAMP '2025-12-01 00:00:00' - c) / 86400000000) AS INTEGER) END
                AS age_days
  FROM (SELECT *, CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
                       THEN coalesce(try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S.%f'),
                                     try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S')) END AS c
        FROM stored_files) f
)
SELECT file_path, pipeline_name, status, file_size, age_days,
       coalesce(age_days IS NOT NULL AND age_days <> 0 AND r IS NOT NULL AND age_days > r, false) AS should_delete,
       CASE WHEN age_days IS NULL OR age_days = 0 THEN 'Unable to determine age'
            WHEN r IS NOT NULL AND age_days > r THEN 'Older than ' || r || ' days'
            WHEN status = 'failed' AND f IS NOT NULL AND age_days <= f
              THEN 'Failed operation within ' || f || ' day retention'
            ELSE 'Within retention period' END AS reason
FROM a, pol
