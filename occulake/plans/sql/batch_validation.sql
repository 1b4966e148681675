-- Points-based validation of every delta batch.
WITH pairs AS (
  SELECT pipeline_run_id, location, "timestamp", count(*) AS n, bool_or(available_spaces < 0) AS neg
  FROM delta_batches GROUP BY 1, 2, 3
), per AS (
  SELECT pipeline_run_id, sum(n) AS total_records, sum(n - 1) AS duplicate_rows, bool_or(neg) AS neg,
         bool_or("timestamp" IS NULL) AS nts, bool_or(location IS NULL) AS nloc,
         bool_or("timestamp" IS NOT NULL AND (NOT regexp_matches("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
                 OR try_strptime("timestamp", '%Y-%m-%dT%H:%M:%S') IS NULL)) AS bad,
         bool_or(n > 1) AS dups
  FROM pairs GROUP BY 1
)
SELECT pipeline_run_id, total_records, duplicate_rows,
       CAST(greatest(100 - (CASE WHEN neg THEN 10 ELSE 0 END + CASE WHEN nts THEN 15 ELSE 0 END
                            + CASE WHEN nloc THEN 15 ELSE 0 END + CASE WHEN bad THEN 20 ELSE 0 END
                            + CASE WHEN dups THEN 10 ELSE 0 END), 0) AS INTEGER) AS quality_score,
       list_filter([CASE WHEN neg THEN 'negative_spaces' END, CASE WHEN nts THEN 'null_timestamp' END,
                    CASE WHEN nloc THEN 'null_location' END, CASE WHEN bad THEN 'bad_timestamp' END,
                    CASE WHEN dups THEN 'duplicates' END], lambda x: x IS NOT NULL) AS issues,
       NOT (neg OR nts OR nloc OR bad OR dups) AS passed
FROM per
