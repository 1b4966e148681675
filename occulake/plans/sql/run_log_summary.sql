-- Events and errors per type and pipeline, with the count of unreadable lines.
SELECT type, pipeline_id, count(*) AS events,
       count(*) FILTER (WHERE status IN ('failed', 'error')) AS error_events, max(ts) AS last_event_at,
       (SELECT count(*) FROM run_events_parsed WHERE NOT good) AS bad_lines
FROM run_events_parsed WHERE good GROUP BY 1, 2
