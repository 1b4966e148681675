-- One metadata row per delta load run (no run reported as still running).
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(ingestion_timestamp, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$')
         THEN try_strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS ing,
    CASE WHEN NOT regexp_matches(coalesce("timestamp", ''), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
              OR try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') IS NULL
              OR location IS NULL OR location = '' OR available_spaces < 0
              OR NOT coalesce(latitude BETWEEN 50 AND 70, true) OR NOT coalesce(longitude BETWEEN 0 AND 20, true)
         THEN 0 ELSE 1 END AS good
  FROM delta_batches
), r AS (
  SELECT pipeline_run_id, min(ing) AS s, max(ing) AS f, count(*) AS n, count(DISTINCT location) AS locs,
         sum(good) AS g
  FROM p GROUP BY 1
), first_run AS (SELECT pipeline_run_id FROM r ORDER BY s NULLS LAST, pipeline_run_id LIMIT 1)
SELECT pipeline_run_id, s AS load_started_at, f AS load_finished_at, n AS records_loaded,
       locs AS distinct_locations, ((2 * 100 * 100 * g + n) // (2 * n)) / 100.0 AS quality_score,
       CASE WHEN pipeline_run_id = (SELECT pipeline_run_id FROM first_run) THEN 'initial' ELSE 'incremental' END
         AS load_mode,
       CAST(floor(epoch_us(f - s) / 1000000) AS BIGINT) AS duration_seconds, 'completed' AS status
FROM r
