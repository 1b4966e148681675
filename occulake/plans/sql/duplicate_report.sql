-- How gated raw readings repeat per cleaned location.
WITH g AS (
  SELECT *, lower(trim(location)) AS loc FROM typed_readings
  WHERE has_valid_timestamp = 1 AND has_valid_spaces = 1 AND location IS NOT NULL
), r AS (
  SELECT loc, recorded_timestamp, count(*) AS n, count(DISTINCT pipeline_run_id) AS runs,
         count(DISTINCT available_spaces_int) AS vals
  FROM g GROUP BY 1, 2
), d AS (
  SELECT loc, count(*) AS distinct_rows FROM (
    SELECT DISTINCT loc, "date", "time", location, latitude, longitude, available_spaces, "timestamp",
           data_source, ingestion_timestamp, pipeline_run_id FROM g) GROUP BY 1
)
SELECT r.loc, sum(n) AS "rows", count(*) AS readings, sum(n) - max(d.distinct_rows) AS exact_copies,
       count(*) FILTER (WHERE runs > 1) AS redelivered, count(*) FILTER (WHERE vals > 1) AS conflicting
FROM r JOIN d USING (loc) GROUP BY r.loc
