-- Headline status tiles: staging counts and report alerts/mean.
WITH s AS (SELECT count(*) AS total_records, count(DISTINCT location) AS locations FROM legacy_base),
r AS (
  SELECT count(*) FILTER (WHERE operational_recommendation LIKE '%Expansion%') AS critical_alerts,
         sum(CAST(round(avg_utilization_pct * 100) AS BIGINT)) AS u, count(avg_utilization_pct) AS n
  FROM performance_report
)
SELECT total_records, locations, critical_alerts,
       CASE WHEN n > 0 THEN CAST((2 * 10 * u + 100 * n) // (200 * n) AS DOUBLE) / 10 END AS avg_utilization
FROM s, r
