-- The 20 newest good events.
SELECT CAST(row_number() OVER (ORDER BY ts DESC, line DESC) AS INTEGER) AS position, ts AS "timestamp", type,
       pipeline_id, status, message
FROM run_events_parsed WHERE good AND ts IS NOT NULL
ORDER BY ts DESC, line DESC LIMIT 20
