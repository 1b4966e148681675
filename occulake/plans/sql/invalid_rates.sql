-- Unusable or capacity-breaking raw readings per cleaned location.
SELECT CASE WHEN lower(trim(location)) <> '' THEN lower(trim(location)) END AS loc,
       count(*) AS readings,
       count(*) FILTER (WHERE spaces IS NULL OR spaces < 0 OR spaces > total_capacity OR recorded_at IS NULL)
         AS invalid_readings,
       CAST((2 * 100 * 100 * count(*) FILTER (WHERE spaces IS NULL OR spaces < 0 OR spaces > total_capacity
                                               OR recorded_at IS NULL) + count(*)) // (2 * count(*)) AS DOUBLE) / 100
         AS invalid_pct
FROM legacy_base GROUP BY 1
