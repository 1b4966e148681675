-- Does a landed feed look like occupancy data.
SELECT 'landed_feed' AS table_name, count(*) AS "rows", 0 AS found_columns, CAST(NULL AS VARCHAR) AS spaces_column,
       CAST(NULL AS BOOLEAN) AS numeric, CAST(NULL AS BOOLEAN) AS negative, false AS accepted
FROM landed_feed
UNION ALL
SELECT 'raw_readings', count(*), 2, 'available_spaces',
       coalesce(bool_and(regexp_matches(available_spaces, '^[+-]?\d+$')) FILTER (WHERE available_spaces IS NOT NULL), true),
       coalesce(bool_or(TRY_CAST(available_spaces AS BIGINT) < 0)
                FILTER (WHERE regexp_matches(available_spaces, '^[+-]?\d+$')), false),
       count(*) > 0
       AND coalesce(bool_and(regexp_matches(available_spaces, '^[+-]?\d+$')) FILTER (WHERE available_spaces IS NOT NULL), true)
       AND NOT coalesce(bool_or(TRY_CAST(available_spaces AS BIGINT) < 0)
                FILTER (WHERE regexp_matches(available_spaces, '^[+-]?\d+$')), false)
FROM raw_readings
