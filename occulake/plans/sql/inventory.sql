-- Storage inventory per folder and in total.
WITH f AS (
  SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, file_size,
         CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?$')
              THEN coalesce(try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S.%f'),
                            try_strptime(regexp_replace(created_at, 'Z$', ''), '%Y-%m-%dT%H:%M:%S')) END AS c
  FROM stored_files
), g AS (
  SELECT folder, count(*) AS objects, sum(file_size) AS total_bytes, max(c) AS newest_created_at FROM f GROUP BY 1
  UNION ALL SELECT '*', count(*), sum(file_size), max(c) FROM f
)
SELECT folder, objects, total_bytes,
       ((2 * 100 * CAST(total_bytes AS HUGEINT) + 1048576) // (2 * CAST(1048576 AS BIGINT))) / 100.0 AS size_mb,
       ((2 * 100 * CAST(total_bytes AS HUGEINT) + 1073741824) // (2 * CAST(1073741824 AS BIGINT))) / 100.0 AS size_gb, newest_created_at
FROM g
