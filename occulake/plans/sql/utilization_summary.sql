-- Mean and max utilisation and reading count per location.
SELECT f.location_key, l.location_category, count(*) AS readings,
       sum(CAST(round(f.utilization_percentage * 100) AS BIGINT)) / count(*) / 100.0 AS avg_utilization,
       max(f.utilization_percentage) AS max_utilization
FROM occupancy_facts f JOIN location_entities l USING (location_key)
GROUP BY 1, 2
