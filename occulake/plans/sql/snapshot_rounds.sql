-- Fetch rounds numbered by fetch time, then run id.
SELECT pipeline_run_id, row_number() OVER (ORDER BY fetched NULLS LAST, pipeline_run_id) AS rn
FROM (SELECT pipeline_run_id, min(ingestion_timestamp) AS fetched FROM availability_snapshots GROUP BY 1)
