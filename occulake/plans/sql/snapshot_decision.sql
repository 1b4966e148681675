-- Per round: change totals, process/skip decision and messages.
WITH c AS (
  SELECT pipeline_run_id, count(*) FILTER (WHERE change_type = 'new') AS new_locations,
         count(*) FILTER (WHERE change_type = 'removed') AS removed_locations,
         count(*) FILTER (WHERE change_type = 'changed') AS changed,
         coalesce(sum(abs(change)), 0) AS magnitude
  FROM snapshot_changes GROUP BY 1
), h AS (SELECT pipeline_run_id, count(*) AS houses FROM availability_snapshots GROUP BY 1),
d AS (
  SELECT r.pipeline_run_id, r.rn, coalesce(c.new_locations, 0) AS new_locations,
         coalesce(c.removed_locations, 0) AS removed_locations,
         CASE WHEN r.rn = 1 THEN h.houses ELSE coalesce(c.changed, 0) END AS changed_locations,
         CAST(coalesce(c.magnitude, 0) AS BIGINT) AS total_change_magnitude
  FROM snapshot_rounds r LEFT JOIN c USING (pipeline_run_id) LEFT JOIN h USING (pipeline_run_id)
)
SELECT pipeline_run_id, CASE WHEN rn = 1 THEN 'baseline' ELSE 'delta' END AS change_type,
       new_locations, removed_locations, changed_locations, total_change_magnitude,
       (new_locations > 0 OR removed_locations > 0 OR changed_locations > 0) AS has_changes,
       (new_locations > 0 OR removed_locations > 0 OR changed_locations >= greatest(3, 2 * new_locations)
        OR total_change_magnitude > 20) AS should_process,
       list_filter([
         CASE WHEN changed_locations > 10 THEN 'High activity detected - consider increasing monitoring frequency' END,
         CASE WHEN new_locations > 0 THEN 'New locations detected' END,
         CASE WHEN total_change_magnitude > 50 THEN 'Large occupancy changes detected - investigate peak hours' END,
         CASE WHEN NOT (new_locations > 0 OR removed_locations > 0 OR changed_locations > 0)
              THEN 'No significant changes - consider reducing processing frequency' END], lambda x: x IS NOT NULL)
         AS recommendations
FROM d
