-- Capacity versus occupancy by location type.
SELECT location_type, avg(total_capacity) AS avg_capacity, avg(current_occupancy) AS avg_occupancy,
       avg(available_clamped) AS avg_available,
       CAST(sum(rate_units) AS DOUBLE) * 100 / (14000 * count(utilization_rate)) AS avg_utilization_rate,
       count(*) AS location_count
FROM legacy_base GROUP BY 1
