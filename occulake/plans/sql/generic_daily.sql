-- Daily mean free spaces per cleaned location of the landed feed, with a level.
WITH p AS (
  SELECT CASE WHEN regexp_matches(dato, '^\d{2}\.\d{2}\.\d{4}$') THEN CAST(try_strptime(dato, '%d.%m.%Y') AS DATE) END
           AS day,
         lower(trim(sted)) AS loc,
         CASE WHEN regexp_matches(trim(antall_ledige_plasser), '^[+-]?\d+$')
              THEN TRY_CAST(trim(antall_ledige_plasser) AS INTEGER) END AS value
  FROM landed_feed
)
SELECT day, loc, count(*) AS readings, avg(value) AS avg_value,
       CASE WHEN avg(value) > 100 THEN 'High' WHEN avg(value) > 50 THEN 'Medium' ELSE 'Low' END AS level
FROM p WHERE day IS NOT NULL AND loc IS NOT NULL AND loc <> '' AND value IS NOT NULL
GROUP BY 1, 2
