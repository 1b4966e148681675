-- Sessions per cleaned location: a gap over 30 minutes starts a new one.
WITH e AS (
  SELECT loc, recorded_timestamp AS ts,
         CASE WHEN recorded_timestamp - lag(recorded_timestamp) OVER (PARTITION BY loc ORDER BY recorded_timestamp)
                   > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS brk
  FROM gated_readings WHERE loc <> ''
), s AS (
  SELECT *, sum(brk) OVER (PARTITION BY loc ORDER BY ts, brk DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS sid FROM e
)
SELECT loc, min(ts) AS session_start, max(ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS readings
FROM s GROUP BY loc, sid
