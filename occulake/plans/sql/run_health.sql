-- Run health from operation progress files.
WITH t AS (
  SELECT count(*) FILTER (WHERE status = 'running') AS active_pipelines,
         count(*) FILTER (WHERE status = 'failed') AS failed_pipelines,
         count(*) FILTER (WHERE status = 'completed' AND success) AS successful_pipelines
  FROM stored_files
)
SELECT active_pipelines, failed_pipelines, successful_pipelines,
       failed_pipelines + successful_pipelines AS total_executions,
       CASE WHEN failed_pipelines + successful_pipelines = 0 THEN 100.0
            ELSE CAST(successful_pipelines AS DOUBLE) * 100 / (failed_pipelines + successful_pipelines) END
         AS success_rate
FROM t
