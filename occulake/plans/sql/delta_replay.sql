-- Final target after replaying the batches in run-id order with a high watermark.
WITH p AS (
  SELECT *, try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') AS recorded_timestamp FROM delta_batches
  WHERE regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
), v AS (SELECT * FROM p WHERE recorded_timestamp IS NOT NULL),
b AS (SELECT pipeline_run_id, max(recorded_timestamp) AS m FROM v GROUP BY 1),
w AS (SELECT pipeline_run_id,
             max(m) OVER (ORDER BY pipeline_run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b),
k AS (SELECT v.* FROM v JOIN w USING (pipeline_run_id) WHERE mark IS NULL OR recorded_timestamp > mark)
SELECT merge_key, location, recorded_timestamp, available_spaces, pipeline_run_id, ingestion_timestamp, partition_date
FROM (
  SELECT *, row_number() OVER (PARTITION BY merge_key ORDER BY pipeline_run_id DESC,
           ingestion_timestamp DESC NULLS LAST, available_spaces DESC NULLS LAST, "timestamp" DESC NULLS LAST,
           location DESC NULLS LAST) AS rn
  FROM k
) WHERE rn = 1
