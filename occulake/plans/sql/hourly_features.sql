-- Hourly feature rows of the last 30 days before 2025-12-01 with a next-hour target.
WITH u AS (
  SELECT *, CAST(round(utilization_percentage * 100) AS BIGINT) AS un FROM occupancy_facts
  WHERE recorded_timestamp >= TIMESTAMP '2025-11-01 00:00:00'
), h AS (
  SELECT location_key, recorded_date, recorded_hour, count(*) AS readings, sum(un) AS s1, sum(un * un) AS s2
  FROM u GROUP BY 1, 2, 3
), g AS (
  SELECT *, (2 * s1 + readings) // (2 * readings) AS a,
         CASE WHEN readings > 1 THEN CAST(round(CAST(
           sqrt(greatest((readings * s2 - s1 * s1) / (readings * (readings - 1)), 0.0)) / 100.0
           AS DECIMAL(38, 15)), 2) AS DOUBLE) END AS std_u
  FROM h WHERE readings >= 3
), w AS (
  SELECT *, a / 100.0 AS avg_u,
         sum(a) OVER s7 AS rs, count(a) OVER s7 AS rn,
         lag(a, 1) OVER sh AS prev, lag(a, 7) OVER sh AS week,
         lead(a / 100.0, 1) OVER (PARTITION BY location_key ORDER BY recorded_date, recorded_hour) AS target_next_hour
  FROM g
  WINDOW sh AS (PARTITION BY location_key, recorded_hour ORDER BY recorded_date),
         s7 AS (PARTITION BY location_key, recorded_hour ORDER BY recorded_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
)
SELECT location_key, recorded_date, recorded_hour, avg_u, std_u, readings,
       rs / (rn * 100.0) AS rolling_7, (a - prev) / 100.0 AS dod_change, (a - week) / 100.0 AS wow_change,
       CASE WHEN a > prev THEN 'increasing' WHEN a < prev THEN 'decreasing' ELSE 'stable' END AS trend,
       target_next_hour,
       CASE WHEN std_u IS NOT NULL
                 AND abs(rn * a - rs) > 2 * CAST(round(std_u * 100) AS BIGINT) * rn THEN 1 ELSE 0 END AS is_anomaly,
       sin(2 * pi() * dayofyear(recorded_date) / 365) AS seasonal_sin,
       cos(2 * pi() * dayofyear(recorded_date) / 365) AS seasonal_cos
FROM w WHERE target_next_hour IS NOT NULL
