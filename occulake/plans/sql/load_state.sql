-- Cumulative load state after each run of raw_readings.
WITH r AS (
  SELECT pipeline_run_id,
         max(CASE WHEN regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
                  THEN try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f') END) AS last_successful_load,
         count(*) AS records
  FROM raw_readings WHERE pipeline_run_id IS NOT NULL GROUP BY 1
)
SELECT pipeline_run_id, last_successful_load, records,
       sum(records) OVER (ORDER BY last_successful_load NULLS LAST, pipeline_run_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total_records_loaded,
       row_number() OVER (ORDER BY last_successful_load NULLS LAST, pipeline_run_id) AS load_count
FROM r
