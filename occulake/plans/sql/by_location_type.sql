-- Utilisation by location type over every raw reading.
SELECT location_type, count(*) AS total_locations,
       CAST(sum(rate_units) AS DOUBLE) * 100 / (14000 * count(utilization_rate)) AS avg_utilization,
       max(utilization_rate) AS peak_utilization, sum(total_capacity) AS total_capacity,
       sum(available_clamped) AS total_available
FROM legacy_base GROUP BY 1
