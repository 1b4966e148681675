-- Check suite with warn and error verdicts.
SELECT check_name, layer, CAST(failures AS BIGINT) AS failures, failures > 0 AS should_warn, failures > 0 AS should_error
FROM check_suite
