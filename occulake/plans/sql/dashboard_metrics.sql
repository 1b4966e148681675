-- Live board at 2025-11-30 12:00: latest fact of the last 30 minutes per location plus KPIs.
WITH latest AS (
  SELECT location_key, recorded_timestamp AS last_updated, available_spaces, occupied_spaces,
         utilization_percentage
  FROM (
    SELECT *, row_number() OVER (PARTITION BY location_key
                                 ORDER BY recorded_timestamp DESC, occupancy_key DESC) AS rn
    FROM occupancy_facts
    WHERE recorded_timestamp >= TIMESTAMP '2025-11-30 12:00:00' - INTERVAL 30 MINUTE
      AND recorded_timestamp <= TIMESTAMP '2025-11-30 12:00:00'
  ) WHERE rn = 1
), board AS (
  SELECT l.location_key, l.estimated_capacity, t.last_updated, t.available_spaces, t.occupied_spaces,
         t.utilization_percentage,
         epoch_us(TIMESTAMP '2025-11-30 12:00:00' - t.last_updated) / 60000000.0 AS minutes_since_update,
         CASE WHEN t.last_updated >= TIMESTAMP '2025-11-30 11:50:00' THEN 'current'
              WHEN t.last_updated >= TIMESTAMP '2025-11-30 11:30:00' THEN 'recent'
              ELSE 'stale' END AS data_freshness,
         CASE WHEN t.utilization_percentage >= 95 THEN 'full' WHEN t.utilization_percentage >= 85 THEN 'almost_full'
              WHEN t.utilization_percentage >= 70 THEN 'busy' WHEN t.utilization_percentage >= 40 THEN 'moderate'
              ELSE 'available' END AS capacity_status
  FROM location_entities l LEFT JOIN latest t USING (location_key)
), k AS (
  SELECT count(*) AS total_locations,
         count(*) FILTER (WHERE data_freshness = 'current') AS current_locations,
         sum(CAST(round(utilization_percentage * 100) AS BIGINT)) AS u,
         count(utilization_percentage) AS n,
         sum(estimated_capacity) AS cap,
         sum(occupied_spaces) AS system_total_occupied,
         sum(available_spaces) AS system_total_available,
         count(*) FILTER (WHERE capacity_status = 'full') AS critical_locations,
         count(*) FILTER (WHERE capacity_status = 'almost_full') AS near_critical_locations
  FROM board
)
SELECT b.location_key, b.estimated_capacity, b.last_updated, b.available_spaces, b.occupied_spaces,
       b.utilization_percentage, b.minutes_since_update, b.data_freshness, b.capacity_status,
       k.total_locations, k.current_locations,
       CASE WHEN k.n > 0 THEN ((2 * 10 * k.u + 100 * k.n) // (200 * k.n)) / 10.0 END AS system_avg_utilization,
       ((2 * k.cap + k.total_locations) // (2 * k.total_locations)) / 1.0 AS system_avg_capacity,
       k.system_total_occupied, k.system_total_available,
       CASE WHEN k.n = 0 THEN 'system_available'
            WHEN k.u >= 9000 * k.n THEN 'system_overloaded' WHEN k.u >= 7500 * k.n THEN 'system_busy'
            WHEN k.u >= 5000 * k.n THEN 'system_moderate' ELSE 'system_available' END AS system_status,
       k.critical_locations, k.near_critical_locations
FROM board b, k
