-- Per column of delta_batches: type, nulls, distinct values, numeric range; rows and duplicates.
WITH t AS (SELECT count(*) AS n FROM delta_batches),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM delta_batches)),
c AS (
  SELECT 1 AS position, 'merge_key' AS column_name, 'string' AS data_type, count(*) - count(merge_key) AS null_count,
         count(DISTINCT merge_key) AS distinct_count, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM delta_batches
  UNION ALL SELECT 2, 'date', 'string', count(*) - count("date"), count(DISTINCT "date"), NULL, NULL FROM delta_batches
  UNION ALL SELECT 3, 'time', 'string', count(*) - count("time"), count(DISTINCT "time"), NULL, NULL FROM delta_batches
  UNION ALL SELECT 4, 'location', 'string', count(*) - count(location), count(DISTINCT location), NULL, NULL FROM delta_batches
  UNION ALL SELECT 5, 'latitude', 'double', count(*) - count(latitude), count(DISTINCT latitude), min(latitude), max(latitude) FROM delta_batches
  UNION ALL SELECT 6, 'longitude', 'double', count(*) - count(longitude), count(DISTINCT longitude), min(longitude), max(longitude) FROM delta_batches
  UNION ALL SELECT 7, 'available_spaces', 'int', count(*) - count(available_spaces), count(DISTINCT available_spaces),
            min(available_spaces), max(available_spaces) FROM delta_batches
  UNION ALL SELECT 8, 'timestamp', 'string', count(*) - count("timestamp"), count(DISTINCT "timestamp"), NULL, NULL FROM delta_batches
  UNION ALL SELECT 9, 'data_source', 'string', count(*) - count(data_source), count(DISTINCT data_source), NULL, NULL FROM delta_batches
  UNION ALL SELECT 10, 'ingestion_timestamp', 'string', count(*) - count(ingestion_timestamp), count(DISTINCT ingestion_timestamp),
            NULL, NULL FROM delta_batches
  UNION ALL SELECT 11, 'pipeline_run_id', 'string', count(*) - count(pipeline_run_id), count(DISTINCT pipeline_run_id), NULL, NULL
            FROM delta_batches
  UNION ALL SELECT 12, 'total_spaces', 'int', count(*) - count(total_spaces), count(DISTINCT total_spaces), min(total_spaces),
            max(total_spaces) FROM delta_batches
  UNION ALL SELECT 13, 'current_occupancy', 'int', count(*) - count(current_occupancy), count(DISTINCT current_occupancy),
            min(current_occupancy), max(current_occupancy) FROM delta_batches
  UNION ALL SELECT 14, 'utilization_rate', 'double', count(*) - count(utilization_rate), count(DISTINCT utilization_rate),
            min(utilization_rate), max(utilization_rate) FROM delta_batches
  UNION ALL SELECT 15, 'partition_date', 'date', count(*) - count(partition_date), count(DISTINCT partition_date), NULL, NULL
            FROM delta_batches
)
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, null_count, distinct_count, min_value, max_value,
       t.n AS "rows", t.n - d.distinct_rows AS duplicate_rows
FROM c, t, d
