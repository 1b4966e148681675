-- Date-hour partitions touched by each delta batch.
SELECT pipeline_run_id, strftime(ts, '%Y-%m-%d_%H') AS partition_key, count(*) AS "rows"
FROM (
  SELECT pipeline_run_id,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$')
         THEN try_strptime(replace("timestamp", 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM delta_batches
) WHERE ts IS NOT NULL GROUP BY 1, 2
