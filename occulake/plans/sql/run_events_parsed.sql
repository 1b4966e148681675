-- Run log lines parsed as JSON objects; good marks lines that are one object.
WITH t AS (
  SELECT line, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS good FROM run_events
), g AS (
  SELECT line, good, json_extract_string(line, '$.type') AS type,
         json_extract_string(line, '$.pipeline_id') AS pipeline_id,
         json_extract_string(line, '$.status') AS status, json_extract_string(line, '$.message') AS message,
         json_extract_string(line, '$.timestamp') AS ts_text
  FROM t WHERE good
)
SELECT line, good, type, pipeline_id, status, message,
       CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$')
            THEN try_strptime(ts_text, '%Y-%m-%dT%H:%M:%S') END AS ts
FROM g
UNION ALL
SELECT line, good, NULL, NULL, NULL, NULL, NULL FROM t WHERE NOT good
